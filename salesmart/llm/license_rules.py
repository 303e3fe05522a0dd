"""Signatures of licenses and notices, for :mod:`salesmart.llm.licenses`.

One line per label, the label first, then its keyword, then its regular
expressions.  They are matched against texts reduced to lower-case words with a
space between them, so "Apache License, Version 2.0" reads "apache license
version 2 0" and a link to it "apache org licenses license 2 0".  Earlier lines
win where matches overlap.  Every expression contains its keyword, whose
absence from a text rules it out.
"""

from __future__ import annotations

#: The rest of a version number, such as the " 0" of "2 0".
_SHORTHAND = {"{v}": "(?:version |v)?", "{the}": "(?:the )?", "{0}": "(?: 0)?", "{later}": "(?: or (?:any )?later(?: version)?)?", "{only}": "(?: only)?"}

#: Phrases that are always reported, whatever longer signature contains them.
BASE = """
cc-by | cc by | cc by
gpl | general public license | general public license
reserved | all rights reserved | all rights reserved
"""

SIGNATURES = """
agpl-3.0 | affero | gnu affero general public license(?: {v}3{0})?{later} | affero gpl {v}3{0} | affero general public license
agpl-3.0 | agpl | agpl {v}3{0}{later} | agplv3 | gnu org licenses agpl(?: 3 0)?
lgpl-2.0 | library general | gnu library general public license(?: {v}2{0})?{later} | library general public license
lgpl-2.1 | lesser general | gnu lesser general public license {v}2 1{later} | lesser general public license {v}2 1
lgpl-3.0 | lesser general | gnu lesser general public license {v}3{0}{later} | lesser general public license {v}3{0}
lgpl | lesser general | gnu lesser general public license | lesser general public license
lgpl-2.1 | lgpl | lgpl {v}2 1{later} | lgplv2 1 | gnu org licenses old licenses lgpl 2 1
lgpl-3.0 | lgpl | lgpl {v}3{0}{later} | lgplv3 | gnu org licenses lgpl(?: 3 0)?
gpl-2.0 | general public | gnu general public license {v}2{0}{later} | general public license {v}2{0}{only} | version 2 of the gnu general public license
gpl-3.0 | general public | gnu general public license {v}3{0}{later} | general public license {v}3{0}{only} | version 3 of the gnu general public license
gpl-1.0 | general public | gnu general public license {v}1{0}{later}
gpl | general public | gnu general public license | general public license
gpl-2.0 | gpl | gnu gpl {v}2{0}{later} | gpl {v}2{0}{later} | gplv2 | gpl 2 0 only
gpl-3.0 | gpl | gnu gpl {v}3{0}{later} | gpl {v}3{0}{later} | gplv3 | gnu org licenses gpl(?: 3 0)?
gfdl-1.3 | free documentation | gnu free documentation license {v}1 3{later}
gfdl-1.2 | free documentation | gnu free documentation license {v}1 2{later}
gfdl | free documentation | gnu free documentation license | free documentation license
gfdl | gfdl | gfdl(?: 1 [123])? | gnu org licenses gfdl
apache-2.0 | apache | apache (?:software )?license {v}2{0} | apache 2(?: 0)? license | licensed under {the}apache 2{0} | apache org licenses license 2 0
apache-1.1 | apache | apache software license {v}1 1 | apache org licenses license 1 1
apache-1.0 | apache | apache software license {v}1 0 | apache org licenses license 1 0
apache | apache | apache (?:software |public )?license
mit | mit | {the}mit license | licensed under {the}mit | mit licensed | opensource org licenses mit | mit x11 license | mit expat license
mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy
mit-0 | mit no attribution | mit no attribution(?: license)?
bsd-0 | bsd | zero clause bsd(?: license)? | bsd zero clause license | 0bsd
bsd-1-clause | clause bsd | (?:1|one) clause bsd(?: license)?
bsd-2-clause | bsd | (?:2|two) clause bsd(?: license)? | bsd (?:2|two) clause(?: license)? | simplified bsd license | freebsd license | opensource org licenses bsd 2 clause
bsd-3-clause | bsd | (?:3|three) clause bsd(?: license)? | bsd (?:3|three) clause(?: license)? | (?:new|modified|revised) bsd license | opensource org licenses bsd 3 clause
bsd-4-clause | bsd | (?:4|four) clause bsd(?: license)? | bsd (?:4|four) clause(?: license)? | original bsd license
bsd | bsd | bsd (?:style )?license | licensed under {the}bsd | bsd licensed
bsd | redistribution and use in source and binary forms | redistribution and use in source and binary forms with or without modification are permitted
isc | isc | {the}isc license | licensed under {the}isc | opensource org licenses isc
isc | permission to use copy modify and | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mpl-1.0 | mozilla | mozilla public license {v}1 0
mpl-1.1 | mozilla | mozilla public license {v}1 1 | mozilla org mpl 1 1
mpl-2.0 | mozilla | mozilla public license {v}2{0} | mozilla org (?:en us )?mpl 2 0
mpl | mozilla | mozilla public license
mpl-2.0 | mpl | mpl {v}2{0} | mplv2
epl-1.0 | eclipse | eclipse public license {v}1{0} | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse public license {v}2{0} | eclipse org legal epl 2 0
epl | eclipse | eclipse public license | eclipse distribution license
cddl-1.0 | common development | common development and distribution license(?: {v}1{0})?
cddl-1.1 | cddl | cddl {v}1 1
cddl-1.0 | cddl | cddl(?: {v}1{0})?
cpl-1.0 | common public | common public license(?: {v}1{0})?
cpal-1.0 | common public attribution | common public attribution license(?: {v}1{0})?
ipl-1.0 | ibm public | ibm public license(?: {v}1{0})?
eupl-1.1 | european union public | european union public licen[cs]e {v}1 1
eupl-1.2 | european union public | european union public licen[cs]e(?: {v}1 2)?
eupl | eupl | eupl(?: {v}1 [012])?
osl-3.0 | open software license | open software license(?: {v}3{0})?
afl-3.0 | academic free | academic free license(?: {v}[123](?: [012])?)?
artistic-1.0 | artistic | artistic license {v}1{0} | original artistic license
artistic-2.0 | artistic | artistic license {v}2{0} | opensource org licenses artistic 2 0
artistic | artistic | {the}(?:perl )?artistic license
perl | same terms as perl | (?:under )?{the}same terms as perl(?: itself)?
python-2.0 | python software foundation | python software foundation license(?: {v}2{0})? | psf license agreement for python software foundation
psf | psf | psf license(?: {v}2{0})?
php-3.01 | php license | {the}php license(?: {v}3(?: 0 ?1)?)?
ruby | ruby license | {the}ruby license
zlib | zlib | {the}zlib(?: libpng)? license | opensource org licenses zlib
libpng | libpng | {the}(?:png reference library|libpng) license(?: {v}2{0})? | libpng license
boost-1.0 | boost | boost software license(?: {v}1{0})? | boost org license 1 0
bsl-1.1 | business source | business source license(?: {v}1 1)?
elastic-2.0 | elastic | elastic license(?: {v}2{0})?
sspl-1.0 | server side public | server side public license(?: {v}1{0})?
unlicense | unlicense | {the}unlicense | unlicense org
unlicense | unencumbered | free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl(?: {v}2{0})? | wtfpl license
beerware | beer | {the}beer ?ware license
cecill-2.1 | cecill | cecill (?:free software license agreement )?{v}2 1
cecill | cecill | cecill(?: [bc])?(?: license)?
ms-pl | microsoft public | microsoft public license
ms-rl | microsoft reciprocal | microsoft reciprocal license
ofl-1.1 | open font | sil open font license(?: {v}1 1)? | open font license(?: {v}1 1)?
ofl-1.1 | scripts sil org | scripts sil org ofl
ncsa | ncsa | (?:university of illinois )?ncsa open source license
qpl-1.0 | q public | {the}q public license(?: {v}1{0})?
sleepycat | sleepycat | {the}sleepycat license
openssl | openssl | {the}openssl license
vim | vim license | {the}vim license
w3c | w3c | w3c software (?:notice and|and document) license | w3c license
x11 | x11 license | {the}x11 license
zpl-2.1 | zope | zope public license(?: {v}2 [01])?
upl-1.0 | universal permissive | universal permissive license(?: {v}1{0})?
postgresql | postgresql license | {the}postgresql license
unicode | unicode license | {the}unicode license(?: agreement)?(?: v3)?
mulan-2.0 | mulan | mulan (?:permissive|public) (?:software )?license(?: {v}2)?
llama | llama | llama (?:[234] )?(?:[0123] )?community license(?: agreement)?
openrail | openrail | (?:creativeml |bigscience )?(?:open rail|openrail)(?: [ms])?(?: license)?
cc0-1.0 | cc0 | cc0(?: {v}1{0})?(?: universal)? | creative commons zero cc0
cc0-1.0 | creative commons zero | creative commons zero(?: {v}1{0})?(?: universal)?
cc0-1.0 | creativecommons org publicdomain zero | creativecommons org publicdomain zero 1 0
cc-by-nc-nd | cc by | cc by nc nd(?: [1234] [05])?
cc-by-nc-sa | cc by | cc by nc sa(?: [1234] [05])?
cc-by-nc | cc by | cc by nc(?: [1234] [05])?
cc-by-nd | cc by | cc by nd(?: [1234] [05])?
cc-by-sa | cc by | cc by sa(?: [1234] [05])?
cc-by | cc by | cc by(?: [1234] [05])?
cc-by-nc-nd | by nc nd | creativecommons org licenses by nc nd(?: [1234] [05])?
cc-by-nc-sa | by nc sa | creativecommons org licenses by nc sa(?: [1234] [05])?
cc-by-nc | org licenses by nc | creativecommons org licenses by nc(?: [1234] [05])?
cc-by-nd | org licenses by nd | creativecommons org licenses by nd(?: [1234] [05])?
cc-by-sa | org licenses by sa | creativecommons org licenses by sa(?: [1234] [05])?
cc-by | org licenses by | creativecommons org licenses by(?: [1234] [05])?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative|atives|s)(?: works)?(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative|atives|s)(?: works)?(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-sa | creative commons | creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by | creative commons | creative commons attribution(?: [1234] [05])?(?: international| unported)?(?: license)?
creative-commons | creative commons | (?:a )?creative commons licen[cs]e | licensed under creative commons
odbl-1.0 | open database | open database license(?: {v}1{0})?
odbl-1.0 | odbl | odbl(?: {v}1{0})? | opendatacommons org licenses odbl
odc-by-1.0 | open data commons attribution | open data commons attribution license(?: {v}1{0})?
odc-by-1.0 | odc by | odc by(?: {v}1{0})?
pddl-1.0 | public domain dedication | (?:open data commons )?public domain dedication and license
ogl-3.0 | open government | open government licen[cs]e(?: {v}[123]{0})?
etalab-2.0 | etalab | (?:etalab )?licence ouverte etalab | etalab open licen[cs]e
dl-de-by-2.0 | datenlizenz deutschland | datenlizenz deutschland namensnennung(?: {v}2{0})?
public-domain | public domain | (?:released|dedicated|placed) (?:in|in to|into|to) the public domain | (?:is|are) in the public domain | public domain work
proprietary | proprietary | proprietary and confidential | confidential and proprietary | proprietary license
proprietary | may not be reproduced | may not be reproduced(?: distributed)?(?: or transmitted)? (?:in any form|without)
proprietary | reproduction | unauthori[sz]ed reproduction | no reproduction without permission | reproduction (?:is )?prohibited
proprietary | commercial use | not for commercial use | for non commercial use only | commercial use (?:is )?prohibited
reserved | reserved | all rights (?:are )?reserved | some rights reserved
reserved | alle rechte vorbehalten | alle rechte vorbehalten
reserved | droits r | tous droits réservés
reserved | todos los derechos | todos los derechos reservados
copyright | copyright | copyright (?:c )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])? | copyright notice | copyright c
spdx | spdx | spdx license identifier [0-9a-z]+(?: [0-9]+)*
license | license | (?:licensed|released|distributed) under {the}(?:[0-9a-z]+ ){1,4}license | license agreement | subject to the terms of the license
"""


def parsed(lines: str) -> list[tuple[str, str, list[str]]]:
    """(label, keyword, expressions) of every line, in order."""
    rules = []
    for line in filter(None, lines.splitlines()):
        for short, full in _SHORTHAND.items():
            line = line.replace(short, full)
        label, keyword, *expressions = line.split(" | ")
        rules.append((label, keyword, expressions))
    return rules
