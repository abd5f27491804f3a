"""Default templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A labeled license text. ``base`` phrases must match exactly and are counted separately."""

    label: str
    text: str
    base: bool = False


BASE_PHRASES = (
    Template("cc-by", "CC BY", base=True),
    Template("gpl", "General Public License", base=True),
    Template("reserved", "All rights reserved", base=True),
)

# Common license names and excerpts from their published notices.
LICENSE_WORDINGS = (
    Template("agpl", "Affero General Public License"),
    Template("apache", "Apache License"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    Template("bsd", "BSD License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template(
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    Template("cc-by-nd", "CC BY-ND"),
    Template(
        "cc-by-nd",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    Template("cc-by-sa", "CC BY-SA"),
    Template(
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
        "International License.",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
