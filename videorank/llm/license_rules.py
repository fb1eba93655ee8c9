"""Signatures of licences, in order of priority.

Each line has a label and a regular expression over a text's lower-cased words with single spaces
between them; it begins with a whole word. ``{a b}`` stands for one rule per choice, and ``{}`` repeats the choice.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

# Sections by how sure a match is: an identifier or a name with its version, wording of the licence itself, a name, a mention.
CERTAINTY = {"versions": 1.0, "wording": 0.95, "names": 0.9, "mentions": 0.5}

SIGNATURES = r"""
[versions]
gpl-{1.0 2.0 3.0}-or-later   gpl {} or later
gpl-{1.0 2.0 3.0}-only       gpl {}(?: only)?
lgpl-{2.0 2.1 3.0}-or-later  lgpl {} or later
lgpl-{2.0 2.1 3.0}-only      lgpl {}(?: only)?
agpl-{1.0 3.0}-or-later      agpl {} or later
agpl-{1.0 3.0}-only          agpl {}(?: only)?
gpl-{1 2 3}.0-or-later       gpl (?:v|version )?{} (?:or|and)(?: any)? (?:later|newer|higher)
gpl-{1 2 3}.0-or-later       gplv{} (?:or|and)(?: any)? (?:later|newer|higher)
gpl-{1 2 3}.0-only           gpl (?:v|version )?{}
gpl-{1 2 3}.0-only           gplv{}(?: only)?
lgpl-{2.1 3}-only            lgpl (?:v|version )?{}
lgpl-{2.1 3}-only            lgplv{}(?: only)?
agpl-{1 3}.0-only            agpl (?:v|version )?{}
agpl-{1 3}.0-only            agplv{}(?: only)?
gpl-{1 2 3}.0-or-later   gnu (?:general public|gpl) licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version |v){}(?: 0)?(?: of the licen[cs]e)? or(?: at your option)?(?: any)? (?:later|newer)
gpl-{1 2 3}.0-only       gnu (?:general public|gpl) licen[cs]e(?: as published by the free software foundation)? (?:version |v|version v)?{}
gpl-{1 2 3}.0-only       gnu gpl (?:version |v)?{}
lgpl-{2 2.1 3}-or-later  gnu (?:lesser|library)(?: general)? public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version |v){} or(?: at your option)?(?: any)? (?:later|newer)
lgpl-{2 2.1 3}-only      gnu (?:lesser|library)(?: general)? public licen[cs]e (?:version |v)?{}
lgpl-{2 2.1 3}-only      gnu lgpl (?:version |v)?{}
agpl-3.0-only            gnu affero general public licen[cs]e (?:version |v)?3
agpl-3.0-or-later        gnu affero general public licen[cs]e (?:version |v)3(?: 0)? or(?: at your option)?(?: any)? later
gfdl-{1.1 1.2 1.3}       gnu free documentation licen[cs]e (?:version |v)?{}
gfdl-{1.1 1.2 1.3}       gfdl (?:version |v)?{}
apache-{1.0 1.1 2.0}     apache(?: software)? licen[cs]e (?:version |v)?{}
apache-{1.0 1.1 2.0}     apache {}
apache-2.0               apache(?: software)? licen[cs]e (?:version |v)?2
apache-2.0               apache2
apache-2.0               apache org licenses license 2 0
cc-by-{nc nd sa nc-sa nc-nd}-{1.0 2.0 2.5 3.0 4.0}  cc by {} {}
cc-by-{1.0 2.0 2.5 3.0 4.0}                         cc by {}
cc-by-{nc nd sa nc-sa nc-nd}-{1.0 2.0 2.5 3.0 4.0}  creativecommons org licenses by {} {}
cc-by-{1.0 2.0 2.5 3.0 4.0}                         creativecommons org licenses by {}
cc-by-nc-sa-{1.0 2.0 2.5 3.0 4.0}  creative commons attribution non ?commercial share ?alike {}
cc-by-nc-nd-{1.0 2.0 2.5 3.0 4.0}  creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)? {}
cc-by-nc-{1.0 2.0 2.5 3.0 4.0}     creative commons attribution non ?commercial {}
cc-by-sa-{1.0 2.0 2.5 3.0 4.0}     creative commons attribution share ?alike {}
cc-by-nd-{1.0 2.0 2.5 3.0 4.0}     creative commons attribution no ?deriv(?:ative)?s?(?: works)? {}
cc-by-{1.0 2.0 2.5 3.0 4.0}        creative commons attribution {}
cc0-1.0                  cc0(?: 1 0)?(?: universal)?
cc0-1.0                  creativecommons org publicdomain zero 1 0
cc-pdm-1.0               creativecommons org publicdomain mark 1 0
bsd-{1 2 3 4}-clause     bsd {} clause(?: licen[cs]e)?
bsd-{1 2 3 4}-clause     {} clause bsd(?: licen[cs]e)?
bsd-2-clause             (?:simplified|freebsd) bsd licen[cs]e
bsd-3-clause             (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause             (?:original|old) bsd licen[cs]e
0bsd                     0bsd
0bsd                     zero clause bsd(?: licen[cs]e)?
mit-0                    mit no attribution
mpl-{1.0 1.1 2.0}        mozilla public licen[cs]e (?:version |v)?{}
mpl-{1.0 1.1 2.0}        mpl (?:version |v)?{}
epl-{1.0 2.0}            eclipse public licen[cs]e (?:version |v)?{}
epl-{1.0 2.0}            epl (?:version |v)?{}
eupl-{1.0 1.1 1.2}       european union public licen[cs]e (?:version |v)?{}
eupl-{1.0 1.1 1.2}       eupl (?:version |v)?{}
cddl-{1.0 1.1}           common development and distribution licen[cs]e (?:version |v)?{}
cddl-{1.0 1.1}           cddl (?:version |v)?{}
artistic-{1.0 2.0}       artistic licen[cs]e (?:version |v)?{}
afl-{1.1 1.2 2.0 2.1 3.0}  academic free licen[cs]e (?:version |v)?{}
osl-{1.0 2.0 2.1 3.0}    open software licen[cs]e (?:version |v)?{}
ofl-{1.0 1.1}            sil open font licen[cs]e (?:version |v)?{}
ofl-{1.0 1.1}            ofl (?:version |v)?{}
bsl-1.0                  boost software licen[cs]e(?: version)?(?: v?1 0)?
busl-1.1                 business source licen[cs]e(?: version)?(?: v?1 1)?
sspl-1.0                 server side public licen[cs]e(?: version)?(?: v?1)?
odc-by-1.0               open data commons attribution licen[cs]e(?: v?1 0)?
odbl-1.0                 open (?:data commons open )?database licen[cs]e(?: v?1 0)?
pddl-1.0                 open data commons public domain dedication(?: and licen[cs]e)?
zpl-{2.0 2.1}            zope public licen[cs]e (?:version |v)?{}
lppl-{1.0 1.1 1.2 1.3}   latex project public licen[cs]e (?:version |v)?{}
cecill-{1.0 1.1 2.0 2.1} cecill(?: free software licen[cs]e)?(?: agreement)? (?:version |v)?{}
ogl-uk-{1.0 2.0 3.0}     open government licen[cs]e (?:version |v)?{}
[wording]
mit             permission is hereby granted free of charge to any person obtaining a copy
isc             permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd            permission to use copy modify and distribute this software and its documentation for any purpose
bsd             redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause    neither the name of(?: [^ ]+){1,6} nor the names of its contributors may be used
bsd-4-clause    all advertising materials mentioning features or use of this software must display
zlib            this software is provided as is without any express or implied warranty
zlib            altered source versions must be plainly marked as such
unlicense       this is free and unencumbered software released into the public domain
gpl             this program is free software you can redistribute it and or modify it
lgpl            this library is free software you can redistribute it and or modify it
mpl-2.0         this source code form is subject to the terms of the mozilla public licen[cs]e
apache-2.0      you may not use this file except in compliance with the licen[cs]e
proprietary     (?:unauthorized|unauthorised) copying of this (?:file|software|document|work)
[names]
agpl            gnu affero general public licen[cs]e
agpl            agpl
lgpl            gnu (?:lesser|library)(?: general)? public licen[cs]e
lgpl            lgpl
gfdl            gnu free documentation licen[cs]e
gfdl            gfdl
gpl             gnu (?:general public licen[cs]e|gpl)
gpl             gpl
apache          apache(?: software)? licen[cs]e
cc-by-{nc nd sa nc-sa nc-nd}  cc by {}
cc-by           cc by
cc-by-nc-sa     creative commons attribution non ?commercial share ?alike
cc-by-nc-nd     creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc        creative commons attribution non ?commercial
cc-by-sa        creative commons attribution share ?alike
cc-by-nd        creative commons attribution no ?deriv(?:ative)?s?
cc-by           creative commons attribution
mit             mit licen[cs]e
mit             mit lizenz
mit             (?:expat|x11) licen[cs]e
isc             isc licen[cs]e
bsd             bsd licen[cs]e
mpl             mozilla public licen[cs]e
epl             eclipse public licen[cs]e
eupl            european union public licen[cs]e
cddl            common development and distribution licen[cs]e
artistic        artistic licen[cs]e
afl             academic free licen[cs]e
osl             open software licen[cs]e
ofl             sil open font licen[cs]e
zlib            zlib(?: libpng)? licen[cs]e
python-2.0      python software foundation licen[cs]e
php-3.0         php licen[cs]e
ruby            ruby licen[cs]e
unlicense       (?:unlicense|unlicence)
wtfpl           wtfpl
lppl            latex project public licen[cs]e
cecill          cecill(?: free software)?(?: licen[cs]e)?
ogl-uk          open government licen[cs]e
ms-{pl rl}      ms {}
ms-pl           microsoft public licen[cs]e
ms-rl           microsoft reciprocal licen[cs]e
public-domain   (?:released|placed|dedicated) (?:in|into|to) the public domain
[mentions]
creative-commons   creative commons(?: licen[cs]e)?
creative-commons   licence creative commons
creative-commons   licencia creative commons
other              spdx license identifier [^ ]+(?: [0-9]+)*(?: clause| only| or later)?
other              (?:licensed|licenced|released|distributed|published) under(?: the)?(?: terms of)?(?: the)?(?: [^ ]+){1,5} licen[cs]e(?: version)?(?: v?[0-9]+)*(?: or later)?
other              (?:lizenziert|veröffentlicht) unter(?: der| den)?(?: [^ ]+){1,5} lizenz
other              (?:publié|distribué) sous(?: la)? licence [^ ]+
other              (?:publicado|distribuido) bajo(?: la)? licencia [^ ]+
"""


class Rule(NamedTuple):
    """A signature: ``word`` is what it begins with, each match has one of ``keywords``, and a smaller ``priority`` wins."""

    priority: int
    word: str
    keywords: tuple[str, ...]
    pattern: str
    label: str
    certainty: float


def license_rules() -> list[Rule]:
    """All signatures, one per choice of words and versions."""
    rules: list[Rule] = []
    section = ""
    for line in filter(None, map(str.strip, SIGNATURES.splitlines())):
        if line.startswith("["):
            section = line.strip("[]")
            continue
        label, pattern = re.match(r"((?:\{[^}]*\}|\S)+)\s+(.*)", line).groups()
        for choice in product(*[c.split() for c in re.findall(r"\{([^}]*)\}", label)]):
            chosen = re.sub(r"\{[^}]*\}", "{}", label).format(*choice)
            wording = pattern.replace("{}", "%s") % tuple(re.sub("[.-]", " ", c) for c in choice)
            first = re.match(r"\(\?:([^)]*)\)|[^ (]+", wording)
            for word in (first.group(1) or first.group()).split("|"):
                whole = word + wording[first.end() :]
                rules.append(Rule(len(rules), word, keywords(whole), f"^{whole}(?= |$)", chosen, CERTAINTY[section]))
    return rules


def keywords(wording: str) -> tuple[str, ...]:
    """The longest word that every match of ``wording`` has, in both spellings if it is 'license'."""
    needed = re.sub(r"\(\?:[^)]*\)\??", " ", wording).replace(" ?", "?")
    words = [w for w in needed.split() if "?" not in w]
    longest = max(words, key=len)
    return tuple(dict.fromkeys(longest.replace("[cs]", c) for c in "cs"))
