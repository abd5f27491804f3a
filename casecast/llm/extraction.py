"""Extract the main content of web pages using line-block text density.

Once the markup is stripped, an article is a dense run of long lines, while boilerplate is short
or sparse. Summing line lengths over a sliding window gives a text density that rises sharply at
the start of the article and drops at its end. Pages are processed independently, so no shuffle is
needed.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from casecast.llm.kernels.markup import extract_text_lines
from casecast.llm.tasks import apply_to_texts


@dataclass(frozen=True)
class LineBlockConfig:
    """Text density thresholds for detecting content blocks.

    A block starts where ``window`` lines contain at least ``surge_chars`` characters, or at the
    page's peak density if that is lower. A run of ``window`` blank lines separates blocks. Blocks
    with at least ``least_share`` of the largest block's character count are kept.
    """

    window: int = 3
    surge_chars: int = 160
    least_share: float = 0.3

    def main_lines(self, lines: list[str]) -> list[str]:
        """Return the lines of the main content blocks, in page order."""
        padded = [*lines, *[""] * self.window]
        prefix_sums = [0, *accumulate(map(len, padded))]
        density = [
            prefix_sums[i + self.window] - prefix_sums[i] for i in range(len(lines))
        ]
        threshold = max(min(self.surge_chars, max(density, default=0)), 1)
        blocks = []
        for _, segment in groupby(range(len(lines)), lambda i: density[i] > 0):
            if dense_indices := [i for i in segment if density[i] >= threshold]:
                blocks.append(
                    _expand_block(
                        padded, dense_indices[0], dense_indices[-1] + self.window
                    )
                )
        sizes = [sum(map(len, block)) for block in blocks]
        min_size = self.least_share * max(sizes, default=0)
        return [
            line
            for size, block in zip(sizes, blocks)
            if size >= min_size
            for line in block
        ]


def _expand_block(lines: list[str], start: int, end: int) -> list[str]:
    """Extend a block over adjacent short lines, such as a title, and return its non-blank lines."""
    while start and lines[start] and lines[start - 1]:
        start -= 1
    while lines[end - 1] and lines[end]:
        end += 1
    return [line for line in lines[start:end] if line]


def extract_main_text(
    html: Column, config: LineBlockConfig = LineBlockConfig(), separator: str = " "
) -> Column:
    """Return each page's main content joined by ``separator``, or an empty string if it has none.

    Null is treated as an empty page. Malformed markup is parsed as a browser would parse it, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        raw_pages = pages.cast(pa.binary()).fill_null(b"").to_pylist()
        page_lines = (
            extract_text_lines(raw_page.decode("utf-8-sig", "replace"))
            for raw_page in raw_pages
        )
        return pa.array(
            [separator.join(config.main_lines(lines)) for lines in page_lines]
        )

    return apply_to_texts(extract_batch, "string", html)


def extract_articles(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted ``text`` and its ``n_chars`` for each page.

    Duplicate rows and null ids or URLs are preserved; other columns are ignored.
    """
    articles = pages.select(
        "page_id", "url", extract_main_text(col("html"), config).alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))
