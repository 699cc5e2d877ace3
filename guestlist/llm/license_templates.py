"""Templates for common licenses and license notices, as (label, template) pairs.

Matching ignores case and punctuation. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text, and
``<<var;name=...;max=N>>`` matches up to N arbitrary words. This is SPDX template markup, except that ``match``
patterns are ignored: a variable without ``max`` matches up to 16 words.
"""

# Templates that match just the name of a license family.
FAMILY_NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name=work;max=10>> to deal in
the <<var;name=work;max=2>> without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the <<var;name=work;max=2>> and to permit persons to whom the
<<var;name=work;max=3>> furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
substantial portions of the <<beginOptional>>Software<<endOptional>>
"""

_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<var;name=bullet;max=1>> Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. <<var;name=bullet;max=1>> Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
<<var;name=bullet;max=1>> Neither the name of <<var;name=holder;max=12>> nor the names of <<var;name=its;max=3>>
contributors may be used to endorse or promote products derived from this software without specific prior written
permission.
"""

_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED <<beginOptional>>BY <<var;name=holder;max=12>><<endOptional>> "AS IS"'

_VERSION = "<<beginOptional>>Version<<endOptional>>"
_PUBLISHER = """
<<beginOptional>>as published by the Free Software Foundation<<endOptional>> <<beginOptional>>either<<endOptional>>
"""

_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# License grants and notices, labelled with their lowercase SPDX identifier where one exists.
LICENSE_TEMPLATES = (
    ("mit", _MIT),
    ("mit", "under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    (
        "apache-2.0",
        f"Apache <<beginOptional>>Software<<endOptional>> License, {_VERSION} 2.0",
    ),
    ("mpl-2.0", "Mozilla Public License, <<var;name=version;max=1>> 2.0"),
    ("epl-2.0", "Eclipse Public License <<var;name=version;max=1>> 2.0"),
    ("bsl-1.0", f"Boost Software License, {_VERSION} 1.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    ("all-rights-reserved", "All rights reserved."),
    *(
        (label, f"{title} {_PUBLISHER} {_VERSION} {version}")
        for label, title, version in _GNU_LICENSES
    ),
    *(
        (f"cc-{code}-{version}", f"{name} {version}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ),
)
