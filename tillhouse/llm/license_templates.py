"""Templates for common license names, standard notices and opening terms. See `tillhouse.llm.licenses` for syntax."""

from typing import NamedTuple

# Confidence that a license applies when a text contains its name, its notice or its terms.
NAME, NOTICE, TERMS = 0.5, 0.9, 1.0


class Template(NamedTuple):
    name: str
    label: str
    confidence: float
    markup: str


NAME_TEMPLATES = (
    Template("mit name", "mit", NAME, "MIT license"),
    Template("apache name", "apache", NAME, "Apache license"),
    Template("gpl name", "gpl", NAME, "General Public License"),
)

_UNDER = "under [the terms of] (the | a | an | )"
_LICENSE = "(license | licence)"
_AS_PUBLISHED = "[as published by the Free Software Foundation] [either]"

# Maps each Creative Commons condition's abbreviation to the markup for its full name.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "(NonCommercial | Non-Commercial)",
    "sa": "(ShareAlike | Share-Alike)",
    "nd": "(NoDerivatives | NoDerivs | No Derivatives)",
}
_CC_VERSION = "(1.0 | 2.0 | 2.5 | 3.0 | 4.0) [International | Unported | Generic]"


def _gnu_notice(label: str, title: str, version: str) -> Template:
    markup = f"{_UNDER} GNU {title} Public {_LICENSE} {_AS_PUBLISHED} {version} [of the {_LICENSE}]"
    return Template(f"{label} notice", label, NOTICE, markup)


def _creative_commons(*conditions: str) -> tuple[Template, Template]:
    label = "-".join(["cc", *conditions])
    title = " ".join(_CC_CONDITIONS[condition] for condition in conditions)
    return (
        Template(f"{label} mark", label, NOTICE, f"{label} {_CC_VERSION}"),
        Template(
            f"{label} title",
            label,
            NOTICE,
            f"Creative Commons {title} ({_CC_VERSION} | {_LICENSE})",
        ),
    )


_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: <bullet:1> Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. <bullet:1> Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
"""

TEMPLATES = (
    *NAME_TEMPLATES,
    Template("mit notice", "mit", NOTICE, f"{_UNDER} MIT {_LICENSE}"),
    Template(
        "mit terms",
        "mit",
        TERMS,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of <work:10> to deal in the
        <work:2> without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, (sublicense | sub license), and/or sell copies of the (Software | Materials)""",
    ),
    Template(
        "apache-2.0 notice",
        "apache-2.0",
        NOTICE,
        f"""{_UNDER} Apache ([Software] {_LICENSE} (version 2.0 | v2.0 | 2.0) | 2.0 {_LICENSE})
        [the "License"; you may not use <work:4> except in compliance with the License]""",
    ),
    _gnu_notice("gpl-2.0", "General", "(version 2 | v2)"),
    _gnu_notice("gpl-3.0", "General", "(version 3 | v3)"),
    _gnu_notice("lgpl-2.1", "Lesser General", "(version 2.1 | v2.1)"),
    _gnu_notice("lgpl-3.0", "Lesser General", "(version 3 | v3)"),
    _gnu_notice("agpl-3.0", "Affero General", "(version 3 | v3)"),
    Template(
        "mpl-2.0 notice",
        "mpl-2.0",
        NOTICE,
        f"Mozilla Public {_LICENSE} (version 2.0 | v. 2.0 | v2.0 | 2.0)",
    ),
    Template(
        "bsd-2-clause terms",
        "bsd-2-clause",
        TERMS,
        f"{_BSD_TWO_CLAUSES} THIS SOFTWARE IS PROVIDED",
    ),
    Template(
        "bsd-3-clause terms",
        "bsd-3-clause",
        TERMS,
        f"""{_BSD_TWO_CLAUSES} <bullet:1> [Neither] the (name | names) of <holder:20> may [not] be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "isc terms",
        "isc",
        TERMS,
        """Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "unlicense terms",
        "unlicense",
        TERMS,
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc0-1.0 mark", "cc0-1.0", NOTICE, "CC0 1.0 [Universal]"),
    *_creative_commons("by"),
    *_creative_commons("by", "sa"),
    *_creative_commons("by", "nd"),
    *_creative_commons("by", "nc"),
    *_creative_commons("by", "nc", "sa"),
    *_creative_commons("by", "nc", "nd"),
    *(
        Template(
            f"{label} identifier", label, NOTICE, f"SPDX-License-Identifier: {label}"
        )
        for label in (
            "mit",
            "apache-2.0",
            "gpl-2.0",
            "gpl-3.0",
            "mpl-2.0",
            "bsd-2-clause",
            "bsd-3-clause",
            "isc",
        )
    ),
)
