"""Entry point for ``python -m casecast`` and ``spark-submit``."""

from casecast.cli import main

if __name__ == "__main__":
    main()
