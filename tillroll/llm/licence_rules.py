"""The signature rules of the licence scan: licence names, and the phrases they occur in.

Signatures are matched against text reduced to lower-case words with one space
between them, so ``Apache License, Version 2.0`` reads ``apache license version 2 0``.
"""

from __future__ import annotations

from dataclasses import dataclass

# label | keyword that begins a word in every match | pattern of the name; names without a version come last in a family
NAMES = """
apache-2.0 | apache | apache(?: software)?(?: licen[sc]e)?(?: version)? v?2(?: 0)?
apache-1.1 | apache | apache(?: software)?(?: licen[sc]e)?(?: version)? v?1 1
apache-1.0 | apache | apache(?: software)?(?: licen[sc]e)?(?: version)? v?1 0
apache | apache | apache(?: software)?
mit | mit | (?:the )?mit
mit-0 | mit | mit (?:0|no attribution)
x11 | x11 | (?:mit )?x11
isc | isc | (?:the )?isc
bsd-0-clause | bsd | (?:0|zero) clause bsd
bsd-2-clause | bsd | (?:(?:2|two) clause|simplified|freebsd) bsd|bsd (?:2|two) clause
bsd-3-clause | bsd | (?:(?:3|three) clause|new|revised|modified) bsd|bsd (?:3|three) clause
bsd-4-clause | bsd | (?:(?:4|four) clause|original|old) bsd|bsd (?:4|four) clause
bsd | bsd | (?:the )?bsd(?: style)?
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e(?: version)? v?3(?: 0)?
agpl | affero | (?:gnu )?affero general public
agpl-3.0 | agpl | (?:gnu )?agpl ?(?:version )?v?3(?: 0)?
agpl | agpl | (?:gnu )?agpl
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[sc]e(?: version)? v?3(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[sc]e(?: version)? v?2 1
lgpl | lesser | (?:gnu )?lesser general public
lgpl-2.0 | library | (?:gnu )?library general public
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?(?:version )?v?3(?: 0)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:version )?v?2 1
lgpl | lgpl | (?:gnu )?lgpl
gpl-3.0 | general | (?:gnu )?general public licen[sc]e(?: version)? v?3(?: 0)?
gpl-2.0 | general | (?:gnu )?general public licen[sc]e(?: version)? v?2(?: 0)?
gpl | general | (?:gnu )?general public
gpl-3.0 | gpl | (?:gnu )?gpl ?(?:version )?v?3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl ?(?:version )?v?2(?: 0)?
gpl | gpl | (?:gnu )?gpl
gfdl | documentation | (?:gnu )?free documentation
mpl-2.0 | mozilla | mozilla public licen[sc]e(?: version)? v?2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[sc]e(?: version)? v?1 1
mpl | mozilla | mozilla public
epl-2.0 | eclipse | eclipse public licen[sc]e(?: version)? v?2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[sc]e(?: version)? v?1(?: 0)?
epl | eclipse | eclipse public
edl-1.0 | eclipse | eclipse distribution
eupl | european | european union public
cddl-1.0 | distribution | common development and distribution
cpl-1.0 | common | common public
cpal-1.0 | attribution | common public attribution
ibm-pl | ibm | ibm public
artistic-2.0 | artistic | artistic licen[sc]e(?: version)? 2(?: 0)?
artistic | artistic | (?:the )?artistic
bsl-1.0 | boost | boost software
busl-1.1 | business | business source
zlib | zlib | zlib(?: libpng)?
libpng | libpng | (?:the )?libpng
openssl | openssl | (?:the )?openssl
php | php | (?:the )?php
python | python | python software foundation
postgresql | postgresql | (?:the )?postgresql
ruby | ruby | (?:the )?ruby
vim | vim | (?:the )?vim
wtfpl | want | do what the fuck you want to public
unlicense | unlicense | (?:the )?unlicense
ms-pl | microsoft | microsoft public
ms-rl | microsoft | microsoft reciprocal
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?
ofl-1.1 | font | (?:sil )?open font
osl-3.0 | open | open software
afl-3.0 | academic | academic free
odbl-1.0 | database | open (?:data commons )?(?:open )?database
odc-by | attribution | open data commons attribution
sspl-1.0 | server | server side public
elastic-2.0 | elastic | (?:the )?elastic
commons-clause | commons | commons clause
qpl-1.0 | public | q public
sleepycat | sleepycat | (?:the )?sleepycat
w3c | w3c | w3c software(?: notice and)?
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd | attribution | (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-sa | attribution | (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc | attribution | (?:creative commons )?attribution non ?commercial
cc-by-sa | attribution | (?:creative commons )?attribution share ?alike
cc-by-nd | attribution | (?:creative commons )?attribution no ?deriv(?:ative)?s
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc | cc | cc by nc
cc-by-sa | cc | cc by sa
cc-by-nd | cc | cc by nd
creative-commons | creative | creative commons(?: attribution)?
""".strip().splitlines()

# priority | phrase around a name; the higher priority wins where one detection lies within another
FORMS = """
4 | spdx licen[sc]e identifier (?:{name})(?: only| or later)?
3 | (?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?(?:{name})(?: licen[sc]e)?
2 | (?:{name}) licen[sc]e
2 | licen[sc]e (?:{name})
""".strip().splitlines()

# label | keyword | priority | a passage of the licence or notice itself
PASSAGES = """
mit | permission | 5 | permission is hereby granted free of charge to any person obtaining a copy
isc | permission | 5 | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution | 5 | redistribution and use in source and binary forms with or without modification are permitted
apache-2.0 | governing | 5 | see the license for the specific language governing permissions and limitations under the license
gpl | redistribute | 5 | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | 5 | you can redistribute it and or modify it under the terms of the gnu lesser general public license
agpl | redistribute | 5 | you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2.0 | source | 5 | this source code form is subject to the terms of the mozilla public license v 2 0
unlicense | unencumbered | 5 | this is free and unencumbered software released into the public domain
zlib | express | 5 | this software is provided as is without any express or implied warranty in no event will the authors
bsl-1.0 | boost | 5 | distributed under the boost software license version 1 0
cc-by-sa | creative | 5 | text is available under the creative commons attribution sharealike license
public-domain | domain | 2 | (?:dedicated to|released into|placed in|in) the public domain
warranty-disclaimer | warranty | 1 | (?:without|no) warranty of any kind
copyright | copyright | 1 | copyright (?:c )?(?:19|20)[0-9][0-9]
proprietary | confidential | 1 | confidential and proprietary
proprietary | reproduced | 1 | may not be reproduced (?:or distributed )?without (?:prior )?(?:written )?permission
all-rights-reserved | reserved | 1 | (?:all|some) rights reserved
""".strip().splitlines()


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    priority: int
    pattern: str


def _fields(line: str, parts: int) -> list[str]:
    return [x.strip() for x in line.split(" | ", parts - 1)]


def signature_rules() -> tuple[Rule, ...]:
    """Every name in every phrase, and the passages, highest priority first."""
    rules = [Rule(label, word, int(rank), form.replace("{name}", name))
             for label, word, name in (_fields(x, 3) for x in NAMES)
             for rank, form in (_fields(x, 2) for x in FORMS)]
    # a name that holds the word licence, such as one with a version after it, needs no phrase
    rules += [Rule(label, word, 2, name) for label, word, name in (_fields(x, 3) for x in NAMES) if "licen" in name]
    rules += [Rule(label, word, int(rank), text) for label, word, rank, text in (_fields(x, 4) for x in PASSAGES)]
    return tuple(sorted(rules, key=lambda r: -r.priority))
