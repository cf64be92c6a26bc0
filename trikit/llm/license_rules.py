"""Signatures of licences, in order of preference.

A section names a keyword without which none of its rules can match. Each rule has a label, a
kind and a regular expression over lower-case words with one space between them; punctuation
is gone, so version 2.0 reads ``2 0``. A rule matches whole words only.
"""

RULES = """
[mit]
mit: exact: under the mit license
mit: name: (?:the )?mit licen[cs]e
mit: name: mit style licen[cs]e
mit: name: expat licen[cs]e mit
mit: mention: (?:licen[cs]e|licen[cs]ed|spdx license identifier)(?: \\S+){0,3} mit
mit-0: name: mit no attribution|mit 0 licen[cs]e|licen[cs]e mit 0
x11: name: x11 mit licen[cs]e|mit x11 licen[cs]e|mit x consortium licen[cs]e
[permission]
mit: text: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc: text: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc: text: permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
hpnd: text: permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
zlib: text: permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
bsl-1: text: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
ofl-1.1: text: permission is hereby granted free of charge to any person obtaining a copy of the font software
gfdl: text: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e
curl: text: permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
postgresql: text: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
proprietary: text: (?:without|except with) (?:the )?(?:prior |express |prior written |express written )permission of the (?:copyright (?:holder|owner)|publisher|author)
[apache]
apache-2: exact: apache license version 2
apache-2: notice: licen[cs]ed under the apache licen[cs]e version 2(?: 0)?(?: the license)?
apache-2: name: apache (?:software )?licen[cs]e v?2(?: 0)?
apache-2: name: apache 2(?: 0)? licen[cs]e
apache-2: name: apache licen[cs]e version 2 0
apache-2: mention: (?:licen[cs]e|identifier) apache 2 0
apache-2: mention: (?:www )?apache org licenses licen[cs]e 2 0
apache-1.1: name: apache (?:software )?licen[cs]e (?:version |v)?1 1
apache-1: name: apache (?:software )?licen[cs]e (?:version |v)?1 0
apache: mention: apache (?:software )?licen[cs]e
[redistribution]
bsd-4: text: all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3: text: redistribution and use in source and binary forms with or without modification are permitted(?: \\S+){1,130} neither the names? of
bsd-2: text: redistribution and use in source and binary forms with or without modification are permitted
[advertising materials]
bsd-4: text: all advertising materials mentioning features or use of this software
[bsd]
bsd-0: name: 0 clause bsd(?: licen[cs]e)?|bsd 0 clause|zero clause bsd|0bsd
bsd-1: name: 1 clause bsd(?: licen[cs]e)?|bsd 1 clause
bsd-2: name: (?:2|two) clause bsd(?: licen[cs]e)?|bsd (?:2|two) clause|simplified bsd licen[cs]e|freebsd licen[cs]e
bsd-3: name: (?:3|three) clause bsd(?: licen[cs]e)?|bsd (?:3|three) clause|(?:new|revised|modified) bsd licen[cs]e
bsd-4: name: (?:4|four) clause bsd(?: licen[cs]e)?|bsd (?:4|four) clause|(?:original|old) bsd licen[cs]e
bsd: notice: (?:use of this source code is governed by|licen[cs]ed under|released under|distributed under) (?:a|the) bsd(?: style)? licen[cs]e
bsd: mention: bsd (?:style )?licen[cs]e
[isc]
isc: name: isc licen[cs]e|licen[cs]e isc|internet systems consortium licen[cs]e
[general public]
agpl-3: notice: gnu affero general public licen[cs]e(?: as published by the free software foundation)? (?:either )?(?:version |v)3
agpl-1: name: affero general public licen[cs]e (?:version |v)?1
agpl-3: name: affero general public licen[cs]e (?:version |v)?3
agpl: mention: (?:gnu )?affero general public licen[cs]e
lgpl-2.1: notice: gnu lesser general public licen[cs]e(?: as published by the free software foundation)? (?:either )?(?:version |v)2 1
lgpl-3: notice: gnu lesser general public licen[cs]e(?: as published by the free software foundation)? (?:either )?(?:version |v)3
lgpl-2: notice: gnu library general public licen[cs]e(?: as published by the free software foundation)? (?:either )?(?:version |v)2
lgpl-2.1: name: lesser general public licen[cs]e (?:version |v)?2 1
lgpl-3: name: lesser general public licen[cs]e (?:version |v)?3
lgpl-2: name: library general public licen[cs]e (?:version |v)?2
lgpl: mention: (?:gnu )?(?:lesser|library) general public licen[cs]e
gpl-2+: notice: gnu general public licen[cs]e as published by the free software foundation either version 2 of the licen[cs]e or at your option any later version
gpl-3+: notice: gnu general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version
gpl-2: notice: gnu general public licen[cs]e as published by the free software foundation version 2
gpl-3: notice: gnu general public licen[cs]e as published by the free software foundation version 3
gpl-2: notice: (?:licen[cs]ed|released|distributed|available) under (?:the terms of )?(?:the )?(?:gnu )?general public licen[cs]e (?:version |v)?2
gpl-3: notice: (?:licen[cs]ed|released|distributed|available) under (?:the terms of )?(?:the )?(?:gnu )?general public licen[cs]e (?:version |v)?3
gpl-1: name: (?:gnu )?general public licen[cs]e (?:version |v)?1
gpl-2: name: (?:gnu )?general public licen[cs]e (?:version |v)?2
gpl-3: name: (?:gnu )?general public licen[cs]e (?:version |v)?3
gpl: mention: gnu general public licen[cs]e
[gpl]
agpl-3: name: (?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?
agpl: mention: (?:gnu )?agpl(?: licen[cs]e)?
lgpl-2.1: name: (?:gnu )?lgpl ?v?2 1(?: only| or later)?
lgpl-2: name: (?:gnu )?lgpl ?v?2(?: 0)?(?: only| or later)?
lgpl-3: name: (?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl: mention: (?:gnu )?lgpl(?: licen[cs]e)?
gpl-2+: name: (?:gnu )?gpl ?v?2(?: 0)? or later
gpl-3+: name: (?:gnu )?gpl ?v?3(?: 0)? or later
gpl-2: name: (?:gnu )?gpl ?(?:version )?v?2(?: 0)?(?: only)?
gpl-3: name: (?:gnu )?gpl ?(?:version )?v?3(?: 0)?(?: only)?
gpl: mention: gnu gpl|gpl licen[cs]ed?|under the gpl
[free documentation]
gfdl-1.1: name: free documentation licen[cs]e (?:version |v)?1 1
gfdl-1.2: name: free documentation licen[cs]e (?:version |v)?1 2
gfdl-1.3: name: free documentation licen[cs]e (?:version |v)?1 3
gfdl: mention: (?:gnu )?free documentation licen[cs]e
[gfdl]
gfdl: mention: (?:gnu )?gfdl
[mozilla]
mpl-2: notice: this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0
mpl-1.1: notice: the contents of this file are subject to the mozilla public licen[cs]e version 1 1
mpl-1: name: mozilla public licen[cs]e (?:version |v ?)?1 0
mpl-1.1: name: mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-2: name: mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
mpl: mention: mozilla public licen[cs]e
[mpl]
mpl-1.1: name: mpl ?v?1 1
mpl-2: name: mpl ?v?2(?: 0)?
[netscape]
npl: name: netscape public licen[cs]e
[eclipse]
epl-1: notice: made available under the terms of the eclipse public licen[cs]e v ?1 0
epl-2: notice: made available under the terms of the eclipse public licen[cs]e (?:v ?)?2 0
epl-1: name: eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?
epl-2: name: eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?
epl: mention: eclipse public licen[cs]e
edl-1: name: eclipse distribution licen[cs]e(?: (?:version |v ?)?1 0)?
[common public]
cpl-1: name: common public licen[cs]e(?: (?:version |v ?)?1 0)?
cpal-1: name: common public attribution licen[cs]e(?: (?:version |v ?)?1 0)?
[ibm public]
ipl-1: name: ibm public licen[cs]e(?: (?:version |v ?)?1 0)?
[common development]
cddl-1: name: common development and distribution licen[cs]e(?: cddl)?(?: (?:version |v ?)?1 0)?
cddl-1.1: name: common development and distribution licen[cs]e(?: cddl)? (?:version |v ?)?1 1
[cddl]
cddl-1: name: cddl ?v?1 0
cddl-1.1: name: cddl ?v?1 1
cddl: mention: cddl licen[cs]e|under the cddl
[european union public]
eupl-1.1: name: european union public licen[cs]e(?: eupl)? (?:version |v ?)?1 1
eupl-1.2: name: european union public licen[cs]e(?: eupl)? (?:version |v ?)?1 2
eupl: mention: european union public licen[cs]e
[eupl]
eupl-1.1: name: eupl ?v?1 1
eupl-1.2: name: eupl ?v?1 2
[cecill]
cecill-2.1: name: cecill (?:version |v ?)?2 1
cecill-b: name: cecill b(?: licen[cs]e)?
cecill-c: name: cecill c(?: licen[cs]e)?
cecill: mention: cecill(?: free software)? licen[cs]e(?: agreement)?|licence cecill
[artistic]
artistic-1: name: artistic licen[cs]e (?:version |v ?)?1 0
artistic-2: name: artistic licen[cs]e (?:version |v ?)?2(?: 0)?
artistic-1: notice: under the same terms as perl itself(?: \\S+){0,12} artistic licen[cs]e
artistic: mention: (?:perl |the )?artistic licen[cs]e
[perl itself]
perl: notice: (?:under|on) the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
[python software]
psf-2: name: python software foundation licen[cs]e(?: (?:version |v ?)?2)?
[zlib]
zlib: name: zlib(?: libpng)? licen[cs]e|licen[cs]e zlib
[libpng]
libpng: name: libpng licen[cs]e|png reference library licen[cs]e
[boost]
bsl-1: notice: distributed under the boost software licen[cs]e version 1 0
bsl-1: name: boost software licen[cs]e(?: (?:version |v ?)?1 0)?
[business source]
busl-1.1: name: business source licen[cs]e(?: (?:version |v ?)?1 1)?
[server side]
sspl-1: name: server side public licen[cs]e(?: (?:version |v ?)?1)?
[elastic]
elastic-2: name: elastic licen[cs]e (?:version |v ?)?2(?: 0)?
elastic: mention: elastic licen[cs]e
[commons clause]
commons-clause: name: commons clause(?: licen[cs]e)?(?: condition)?
[unlicense]
unlicense: name: (?:the )?unlicense
[public domain]
unlicense: text: this is free and unencumbered software released into the public domain
cc0-1: name: public domain dedication(?: cc0)?(?: 1 0)?
pddl-1: name: public domain dedication and licen[cs]e(?: pddl)?
public-domain: notice: (?:is|are|been) (?:hereby )?(?:placed|released|dedicated) (?:in|into|to) the public domain
public-domain: mention: (?:is|are) in the public domain
[cc0]
cc0-1: name: (?:creative commons )?(?:zero )?cc0(?: 1 0)?(?: universal)?
[cc by]
cc-by-nc: exact: cc by nc
cc-by-nc-sa: name: cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd: name: cc by nc nd(?: [1-4] [05])?
cc-by-nc: name: cc by nc(?: [1-4] [05])?
cc-by-sa: name: cc by sa(?: [1-4] [05])?
cc-by-nd: name: cc by nd(?: [1-4] [05])?
cc-by: name: cc by(?: [1-4] [05])?
[creative commons]
cc-by-nc-sa: name: creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?
cc-by-nc-nd: name: creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?
cc-by-nc: name: creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?
cc-by-sa: name: creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?
cc-by-nd: name: creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?
cc-by: name: creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?
cc0-1: name: creative commons (?:zero|public domain dedication)
creative-commons: mention: creative commons(?: licen[cs]e)?
[creativecommons]
cc0-1: name: creativecommons org publicdomain zero 1 0
cc-by-nc-sa: name: creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd: name: creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc: name: creativecommons org licenses by nc [1-4] [05]
cc-by-sa: name: creativecommons org licenses by sa [1-4] [05]
cc-by-nd: name: creativecommons org licenses by nd [1-4] [05]
cc-by: name: creativecommons org licenses by [1-4] [05]
[open database]
odbl-1: name: open database licen[cs]e(?: odbl)?(?: (?:version |v ?)?1 0)?
[odbl]
odbl-1: name: odbl(?: ?v?1 0)?
[open data commons]
odc-by-1: name: open data commons attribution licen[cs]e(?: (?:version |v ?)?1 0)?
pddl-1: name: open data commons public domain dedication(?: and)? licen[cs]e
[community data]
cdla-permissive: name: community data licen[cs]e agreement permissive(?: (?:version |v ?)?[12] 0)?
cdla-sharing: name: community data licen[cs]e agreement sharing(?: (?:version |v ?)?1 0)?
[open government]
ogl-3: name: open government licen[cs]e (?:version |v ?)?3(?: 0)?
ogl: mention: open government licen[cs]e
[licence ouverte]
etalab-2: name: licence ouverte(?: open licence)?(?: (?:version |v ?)?2 0)?
[datenlizenz]
dl-de-by-2: name: datenlizenz deutschland namensnennung(?: (?:version )?2 0)?
dl-de-zero-2: name: datenlizenz deutschland zero(?: (?:version )?2 0)?
[font licen]
ofl-1.1: name: (?:sil )?open font licen[cs]e(?: (?:version |v ?)?1 1)?
ubuntu-font: name: ubuntu font licen[cs]e(?: (?:version |v ?)?1 0)?
[wtfpl]
wtfpl: name: wtfpl(?: (?:version |v ?)?2)?
[what the fuck]
wtfpl: name: do what the fuck you want to(?: public licen[cs]e)?
[beer]
beerware: text: if we meet some day and you think this stuff is worth it you can buy me a beer in return
beerware: name: beer ?ware licen[cs]e
[openssl]
openssl: notice: this product includes software developed by the openssl project
openssl: name: openssl(?: ssleay)? licen[cs]e
[php]
php-3: name: php licen[cs]e (?:version |v ?)?3(?: 0[01]?)?
php: mention: php licen[cs]e
[ruby]
ruby: name: ruby licen[cs]e|same terms as ruby
[postgresql]
postgresql: name: postgresql licen[cs]e
[illinois]
ncsa: name: university of illinois(?: ncsa)? open source licen[cs]e
[ncsa]
ncsa: name: ncsa (?:open source )?licen[cs]e
[microsoft]
ms-pl: name: microsoft public licen[cs]e(?: ms pl)?
ms-rl: name: microsoft reciprocal licen[cs]e(?: ms rl)?
[vim]
vim: name: vim licen[cs]e
[curl]
curl: name: curl licen[cs]e
[tcl]
tcl: name: tcl(?: tk)? licen[cs]e
[zope]
zpl-2.1: name: zope public licen[cs]e(?: zpl)? (?:version |v ?)?2 1
zpl: mention: zope public licen[cs]e
[w3c]
w3c: name: w3c software(?: notice and| and document notice and)? licen[cs]e
[q public]
qpl-1: name: q public licen[cs]e(?: (?:version |v ?)?1 0)?
[sleepycat]
sleepycat: name: sleepycat licen[cs]e
[unicode]
unicode-3: name: unicode licen[cs]e (?:version |v ?)?3
unicode: name: unicode (?:inc )?licen[cs]e(?: agreement)?
[academic free]
afl-3: name: academic free licen[cs]e (?:version |v ?)?3 0
afl: mention: academic free licen[cs]e
[open software]
osl-3: name: open software licen[cs]e (?:version |v ?)?3 0
osl: mention: open software licen[cs]e
[educational community]
ecl-2: name: educational community licen[cs]e(?: (?:version |v ?)?2 0)?
[freetype]
ftl: name: freetype (?:project )?licen[cs]e
[imagemagick]
imagemagick: name: imagemagick licen[cs]e
[good not evil]
json: text: the software shall be used for good not evil
[mulan]
mulan-psl-2: name: mulan (?:psl|permissive software licen[cs]e)(?: v ?2)?
[blue oak]
blueoak-1: name: blue oak model licen[cs]e(?: 1 0 0)?
[polyform]
polyform-noncommercial: name: polyform noncommercial licen[cs]e(?: 1 0 0)?
polyform: mention: polyform(?: \\S+){1,3} licen[cs]e
[rail]
openrail-m: name: (?:creativeml |bigscience )?open ?rail(?: \\+\\+)?(?: m)?(?: licen[cs]e)?
[llama]
llama: name: llama (?:[234](?: [0-9])? )?community licen[cs]e(?: agreement)?
[gemma]
gemma: name: gemma terms of use
[solderpad]
shl: name: solderpad hardware licen[cs]e(?: (?:version |v ?)?[0-9]+ [0-9]+)?
[cern]
cern-ohl-2: name: cern open hardware licen[cs]e(?: (?:version |v ?)?2)?
[reserved]
proprietary: mention: all rights (?:are )?reserved|tous droits réservés
[derechos]
proprietary: mention: (?:todos los|reservados todos los) derechos(?: reservados)?
[alle rechte]
proprietary: mention: alle rechte vorbehalten
[confidential]
proprietary: notice: (?:this (?:document|software|material) (?:is|contains) )?confidential and proprietary(?: information)?
[may not be reproduced]
proprietary: text: may not be reproduced(?: \\S+){0,12} (?:in whole or in part|in any form|without)
[reproduction]
proprietary: text: (?:unauthori[sz]ed|no) reproduction(?: \\S+){0,6} (?:prohibited|permitted|allowed)
[evaluation]
evaluation: notice: for (?:internal )?evaluation purposes only
[personal use]
personal-use: notice: (?:free )?for personal(?: and)? non ?commercial use only|for personal use only
[academic]
academic-use: notice: for (?:academic|research|academic and research) (?:use|purposes) only
[shareware]
shareware: mention: this (?:program|software) is shareware
[freeware]
freeware: mention: (?:this (?:program|software) is|distributed as) freeware
[copyright]
copyleft: mention: copyright(?: \\S+){0,8} copyleft
[licen]
other: mention: (?:licen[cs]ed|released|distributed) under (?:the terms of )?(?:the |an? )?\\S+(?: \\S+){0,3} licen[cs]e
other: mention: (?:subject to|see|read|accept) the (?:terms of the )?(?:end user )?licen[cs]e(?: agreement)?
"""
