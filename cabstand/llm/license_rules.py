"""Detection rules for software, data and content licences.

Patterns match whole words in normalized text (lowercase words separated by single spaces), so "GPL-2.0+" becomes
``gpl 2 0``. Labels are lowercase SPDX identifiers, or the licence family when no version is specified.

Each table line contains a label, keywords and a pattern. Keywords are a prefilter: a rule runs only on texts that
contain one of them, so every match of the pattern must include a keyword.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


# Placeholders expanded in the rule patterns.
_PLACEHOLDER_PATTERNS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v |v)?",
    "<name>": "(?:[^ ]+ ){1,8}?",
    "<fsf>": "as published by the free software foundation",
    "<later>": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<under>": "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?",
}

# Excerpts from the licence texts.
_TEXT_RULES = """
mit               charge           permission is hereby granted free of charge to any person obtaining a copy of this software
mit               substantial      this permission notice shall be included in all copies or substantial portions of the software
x11               consortium       the name of the x consortium shall not be used in advertising
ncsa              deal             to deal with the software without restriction
apache-2.0        reproduction     terms and conditions for use reproduction and distribution
apache-2.0        agreed           unless required by applicable law or agreed to in writing software distributed under the license
apache-2.0        asf              licensed to the apache software foundation asf under one or more contributor license agreements
apache-1.1        apache           the names apache and apache software foundation must not be used to endorse
bsd               redistribution   redistribution and use in source and binary forms with or without modification are permitted
bsd               redistributions  redistributions in binary form must reproduce the above copyright notice
bsd-3-clause      endorse          neither the name of <name>nor the names of (?:its |their )?contributors may be used to endorse
bsd-4-clause      advertising      all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear  patent         no express or implied licenses to any party s patent rights are granted by this license
isc               fee              permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd              fee              for any purpose with or without fee is hereby granted the software is provided as is
hpnd              fee              permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql        fee              for any purpose without fee and without a written agreement is hereby granted
zlib              misrepresented   the origin of this software must not be misrepresented
zlib              plainly          altered source versions must be plainly marked as such
bsl-1.0           organization     permission is hereby granted free of charge to any person or organization obtaining a copy of the software
unlicense         unencumbered     this is free and unencumbered software released into the public domain
cc0-1.0           waived           has waived all copyright and related or neighbou?ring rights
cc0-1.0           dedicated        dedicated all copyright and related and neighbou?ring rights to this software to the public domain
gpl-3.0           copyleft         the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0           june             gnu general public license version 2 june 1991
gpl-3.0           june             gnu general public license version 3 29 june 2007
lgpl-2.1          designated       the lesser general public license applies to some specially designated software packages
lgpl-3.0          incorporates     this version of the gnu lesser general public license incorporates the terms and conditions of version 3
agpl-3.0          cooperation      designed to ensure cooperation with the community in the case of network server software
gfdl              invariant        with no invariant sections no front cover texts and no back cover texts
mpl-2.0           mozilla          this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0           mpl              if a copy of the mpl was not distributed with this file
mpl-1.1           mozilla          the contents of this file are subject to the mozilla public license version 1 1
epl               accompanying     the accompanying program is provided under the terms of this eclipse public license
cpl-1.0           accompanying     the accompanying program is provided under the terms of this common public license
cddl              cddl             include this cddl header in each file
ms-pl             governs          this license governs use of the accompanying software if you use the software you accept this license
ofl-1.1           font             neither the font software nor any of its individual components in original or modified versions may be sold by itself
artistic-1.0      semblance        the copyright holder maintains some semblance of artistic control
artistic-2.0      establishes      this license establishes the terms under which a given free software package may be copied
openssl           openssl          this product includes software developed by the openssl project
psf-2.0           psf              this license agreement is between the python software foundation psf
beerware          beer             you think this stuff is worth it you can buy me a beer in return
json              evil             the software shall be used for good not evil
fsfap             royalty          copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful             unlimited        the free software foundation gives unlimited permission to copy
unicode           unicode          to any person obtaining a copy of the unicode data files
blessing          blessing         in place of a legal notice here is a blessing
commons-clause    sell             the license does not grant to you the right to sell the software
busl-1.1          anniversary      effective on the change date or the fourth anniversary of the first publicly available distribution
elastic-2.0       hosted           you may not provide the software to third parties as a hosted or managed service
lppl              lppl             this work has the lppl maintenance status
"""

# URLs where the licences are published.
_URL_RULES = """
apache-2.0        apache           apache org licenses license 2 0
apache-1.1        apache           apache org licenses license 1 1
mit               opensource       opensource org licenses? mit(?: license)?
mit               mit              mit license org
bsd-2-clause      opensource       opensource org licenses? bsd 2 clause
bsd-3-clause      opensource       opensource org licenses? bsd 3 clause
isc               opensource       opensource org licenses? isc
gpl               gnu              gnu org (?:licenses|copyleft) gpl
gpl-2.0           gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0           gnu              gnu org licenses gpl 3 0
lgpl              gnu              gnu org (?:licenses lgpl|copyleft lesser)
lgpl-2.1          gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0          gnu              gnu org licenses lgpl 3 0
agpl-3.0          gnu              gnu org licenses agpl(?: 3 0)?
gfdl              gnu              gnu org (?:licenses|copyleft) fdl
mpl-2.0           mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0           eclipse          eclipse org legal epl v10
epl-2.0           eclipse          eclipse org legal epl (?:2 0|v20)
cc0-1.0           creativecommons  creativecommons org publicdomain zero(?: 1 0)?
public-domain     creativecommons  creativecommons org publicdomain mark(?: 1 0)?
unlicense         unlicense        unlicense org
bsl-1.0           boost            boost org license 1 0
ofl               sil              scripts sil org ofl
odbl-1.0          opendatacommons  opendatacommons org licenses odbl
odc-by-1.0        opendatacommons  opendatacommons org licenses by
pddl-1.0          opendatacommons  opendatacommons org licenses pddl
lppl              lppl             latex project org lppl
ogl-uk            nationalarchives  nationalarchives gov uk doc open government licence
php-3.01          php              php net license 3 01
"""

# Versioned licence names and their short identifiers.
_VERSION_RULES = """
apache-2.0        apache           apache (?:software |public )?(?:<license> )?<v>2(?: 0)?(?: <license>)
apache-2.0        apache           apache (?:software |public )?<license> <v>2(?: 0)?
apache-2.0        apache           (?:<under>|<license> |<license> identifier )apache <v>2(?: 0)?
apache-1.1        apache           apache (?:software )?<license> <v>1 1
apache-1.0        apache           apache (?:software )?<license> <v>1 0
agpl-3.0-or-later affero           (?:gnu )?affero general public <license> (?:<fsf> )?(?:either )?<v>3(?: 0)? (?:of the <license> )?<later>
agpl-3.0-or-later agpl,agplv3      (?:agpl <v>3|agplv3)(?: 0)? <later>
agpl-3.0          affero           (?:gnu )?affero (?:general public <license>|gpl) <v>3(?: 0)?
agpl-3.0          agpl,agplv3,agpl3  (?:gnu )?(?:agpl <v>3|agplv?3)(?: 0)?(?: only)?
agpl-1.0          agpl             agpl <v>1(?: 0)?
lgpl-3.0-or-later lesser           (?:gnu )?lesser general public <license> (?:<fsf> )?(?:either )?<v>3(?: 0)? (?:of the <license> )?<later>
lgpl-2.1-or-later lesser           (?:gnu )?lesser general public <license> (?:<fsf> )?(?:either )?<v>2 1 (?:of the <license> )?<later>
lgpl-2.0-or-later library          (?:gnu )?library general public <license> (?:<fsf> )?(?:either )?<v>2(?: 0)? (?:of the <license> )?<later>
lgpl-3.0-or-later lgpl,lgplv3      (?:lgpl <v>3|lgplv3)(?: 0)? <later>
lgpl-2.1-or-later lgpl,lgplv2      (?:lgpl <v>2|lgplv2) 1 <later>
lgpl-3.0          lesser           (?:gnu )?lesser (?:general public <license>|gpl) (?:<fsf> )?<v>3(?: 0)?
lgpl-2.1          lesser           (?:gnu )?lesser (?:general public <license>|gpl) (?:<fsf> )?<v>2 1
lgpl-2.0          library          (?:gnu )?library general public <license> <v>2(?: 0)?
lgpl-3.0          lgpl,lgplv3,lgpl3  (?:gnu )?(?:lgpl <v>3|lgplv?3)(?: 0)?(?: only)?
lgpl-2.1          lgpl,lgplv2,lgpl2  (?:gnu )?(?:lgpl <v>2|lgplv?2) 1(?: only)?
lgpl-2.0          lgpl,lgplv2,lgpl2  (?:gnu )?(?:lgpl <v>2|lgplv?2)(?: 0)?(?: only)?
gpl-3.0-or-later  general          (?:gnu )?general public <license> (?:<fsf> )?(?:either )?<v>3(?: 0)? (?:of the <license> )?<later>
gpl-2.0-or-later  general          (?:gnu )?general public <license> (?:<fsf> )?(?:either )?<v>2(?: 0)? (?:of the <license> )?<later>
gpl-1.0-or-later  general          (?:gnu )?general public <license> (?:<fsf> )?(?:either )?<v>1(?: 0)? <later>
gpl-3.0-or-later  gpl,gplv3        (?:gnu )?(?:gpl <v>3|gplv3)(?: 0)? <later>
gpl-2.0-or-later  gpl,gplv2        (?:gnu )?(?:gpl <v>2|gplv2)(?: 0)? <later>
gpl-3.0           general          (?:gnu )?general public <license> (?:gpl |<fsf> )?<v>3(?: 0)?
gpl-2.0           general          (?:gnu )?general public <license> (?:gpl |<fsf> )?<v>2(?: 0)?
gpl-1.0           general          (?:gnu )?general public <license> version 1(?: 0)?
gpl-3.0           gnu              version 3 of the gnu general public <license>
gpl-2.0           gnu              version 2 of the gnu general public <license>
gpl-3.0           gpl,gplv3,gpl3   (?:gnu )?(?:gpl <v>3|gplv?3)(?: 0)?(?: only)?
gpl-2.0           gpl,gplv2,gpl2   (?:gnu )?(?:gpl <v>2|gplv?2)(?: 0)?(?: only)?
gfdl-1.3          documentation,gfdl  (?:(?:gnu )?free documentation <license>|gfdl) <v>1 3
gfdl-1.2          documentation,gfdl  (?:(?:gnu )?free documentation <license>|gfdl) <v>1 2
gfdl-1.1          documentation,gfdl  (?:(?:gnu )?free documentation <license>|gfdl) <v>1 1
mpl-2.0           mozilla,mpl      (?:mozilla public <license>|mpl) <v>2(?: 0)?
mpl-1.1           mozilla,mpl      (?:mozilla public <license>|mpl) <v>1 1
mpl-1.0           mozilla,mpl      (?:mozilla public <license>|mpl) <v>1 0
epl-2.0           eclipse,epl      (?:eclipse public <license>|epl) <v>2 0
epl-1.0           eclipse,epl      (?:eclipse public <license>|epl) <v>1 0
cddl-1.1          distribution,cddl  (?:common development and distribution <license>|cddl) <v>1 1
cddl-1.0          distribution,cddl  (?:common development and distribution <license>|cddl) <v>1 0
eupl-1.2          european,eupl    (?:european union public <license>|eupl) <v>1 2
eupl-1.1          european,eupl    (?:european union public <license>|eupl) <v>1 1
bsd-2-clause-patent  bsd           bsd (?:2 clause|plus) patent(?: <license>)?
bsd-3-clause-clear   bsd           bsd 3 clause clear(?: <license>)?|clear bsd <license>
bsd-1-clause      bsd              (?:bsd (?:1|one) clause|(?:1|one) clause bsd)(?: <license>)?
bsd-2-clause      bsd              (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <license>)?
bsd-3-clause      bsd              (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <license>)?
bsd-4-clause      bsd              (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: <license>)?
bsd-2-clause      bsd,freebsd      (?:simplified bsd|freebsd) <license>
bsd-3-clause      bsd              (?:new|revised|modified) bsd <license>
bsd-4-clause      bsd              (?:original|old) bsd <license>
0bsd              bsd,0bsd         (?:0bsd|bsd zero clause|zero clause bsd)(?: <license>)?
mit-0             mit              mit (?:no attribution|0 <license>)|<license> identifier mit 0
artistic-2.0      artistic         artistic (?:<license> )?<v>2 0
artistic-1.0      artistic         artistic (?:<license> )?<v>1 0
afl-3.0           academic,afl     (?:academic free <license>|afl) <v>3 0
afl-2.1           academic,afl     (?:academic free <license>|afl) <v>2 1
osl-3.0           software,osl     (?:open software <license>|osl) <v>3 0
osl-2.1           software,osl     (?:open software <license>|osl) <v>2 1
ecl-2.0           educational,ecl  (?:educational community <license>|ecl) <v>2 0
ofl-1.1           font,ofl         (?:sil )?(?:open font <license>|ofl) <v>1 1
lppl-1.3c         latex,lppl       (?:latex project public <license>|lppl) <v>1 3c?
cecill-2.1        cecill           cecill (?:free software <license> agreement )?<v>2 1
cecill-b          cecill           cecill b
cecill-c          cecill           cecill c
zpl-2.1           zope,zpl         (?:zope public <license>|zpl) <v>2 1
apsl-2.0          apple,apsl       (?:apple public source <license>|apsl) <v>2 0
php-3.01          php              php <license> <v>3 01|version 3 01 of the php <license>
mulanpsl-2.0      mulan,mulanpsl   (?:mulan psl|mulanpsl|mulan permissive software <license>) <v>2(?: 0)?
blueoak-1.0.0     oak,blueoak      blue oak model <license>|blueoak 1 0 0
elastic-2.0       elastic          elastic <license> <v>2(?: 0)?
ogl-uk-3.0        government,ogl   (?:open government <license>|ogl uk) <v>3(?: 0)?
cdla-permissive   community,cdla   (?:community data <license> agreement|cdla) permissive
cdla-sharing      community,cdla   (?:community data <license> agreement|cdla) sharing
dl-de-by-2.0      datenlizenz      datenlizenz deutschland (?:– )?namensnennung
dl-de-zero-2.0    datenlizenz      datenlizenz deutschland (?:– )?zero
cc0-1.0           cc0,zero         cc0(?: 1 0)?(?: universal)?|(?:creative commons|cc) zero
"""

# Unversioned licence names, including German, French and Spanish variants.
_NAME_RULES = """
mit               mit              <under>mit(?: <license>)?
mit               mit              (?:spdx )?<license> (?:identifier )?mit
mit               mit,expat        (?:mit (?:x11 |style |expat )?|expat )<license>d?
mit               mit              mit lizenz ver(?:ö|oe)ffentlicht|unter der mit lizenz|licencia mit
apache            apache           apache (?:software |style )?(?:<license>d?|lizenz)|licen(?:ce|cia) apache
agpl              affero           (?:gnu )?affero (?:general public <license>|gpl)
agpl              agpl             (?:gnu )?agpl
lgpl              lesser,library   (?:gnu )?(?:lesser|library) (?:general )?public <license>
lgpl              lgpl             (?:gnu )?lgpl
gpl               gnu              gnu (?:general )?public <license>
gpl               gpl              gnu gpl|<under>gpl|gpl <license>d?
gpl               gnu              licence publique g(?:é|e)n(?:é|e)rale gnu
gpl               gnu              licencia p(?:ú|u)blica general (?:de )?gnu
gfdl              documentation,gfdl  (?:gnu )?free documentation <license>|gfdl
gfdl              gnu              gnu lizenz f(?:ü|ue)r freie dokumentation
bsd               bsd              bsd (?:style |like )?(?:<license>d?|lizenz)|licen(?:ce|cia) bsd
isc               isc              isc <license>d?|<license> (?:identifier )?isc
mpl               mozilla          mozilla public <license>
epl               eclipse          eclipse public <license>
edl-1.0           eclipse          eclipse distribution <license>
cpl-1.0           common           common public <license>
cpal-1.0          attribution      common public attribution <license>
cddl              distribution,cddl  common development and distribution <license>|cddl
eupl              european,eupl    european union public <license>|eupl
artistic          artistic         artistic licen[cs]e (?:or|and) the (?:gnu|gpl)|<under>artistic <license>
artistic          perl             under the same terms as perl(?: 5)? itself
afl               academic         academic free <license>
osl               software         open software <license>
ofl               font             (?:sil )?open font <license>
lppl              latex            latex project public <license>
cecill            cecill           cecill <license>|<license> cecill
zlib              zlib             zlib (?:libpng )?<license>|<license> (?:identifier )?zlib
libpng            libpng           libpng <license>
bsl-1.0           boost,bsl        boost software <license>(?: <v>1 0)?|bsl 1 0
busl-1.1          business,busl    business source <license>(?: <v>1 1)?|busl 1 1
sspl-1.0          server,sspl      server side public <license>|sspl <v>1(?: 0)?
unlicense         unlicense        (?:the|<license>|<license> identifier) unlicense
wtfpl             wtfpl,want       wtfpl|do what the [^ ]+ you want to public <license>
beerware          beerware,beer    beerware|beer ware <license>
ms-pl             microsoft,pl     microsoft public <license>|<license> (?:identifier )?ms pl
ms-rl             microsoft,rl     microsoft reciprocal <license>|<license> (?:identifier )?ms rl
psf-2.0           python,psf       (?:python software foundation|psf) <license>
postgresql        postgresql       postgresql <license>
openssl           openssl,ssleay   (?:openssl|ssleay) <license>
openldap          openldap         openldap public <license>
ncsa              ncsa             (?:university of illinois )?ncsa open source <license>
x11               x11              x11 <license>
ruby              ruby             ruby (?:s )?<license>
vim               vim              vim <license>
php               php              php <license>
curl              curl             curl <license>
icu               icu              icu <license>
unicode           unicode          unicode (?:inc )?<license>(?: agreement)?
w3c               w3c              w3c (?:software |document |software and document )(?:notice and )?<license>
upl-1.0           permissive,upl   universal permissive <license>|upl 1 0
zpl               zope             zope public <license>
apsl              apple            apple public source <license>
ipl-1.0           ibm              ibm public <license>
npl               netscape         netscape public <license>
spl-1.0           sun              sun public <license>
qpl-1.0           q,qpl            q public <license>|qpl 1 0
rpl               reciprocal       reciprocal public <license>
lpl               lucent           lucent public <license>
erlpl-1.1         erlang           erlang public <license>
efl               eiffel           eiffel forum <license>
sleepycat         sleepycat        sleepycat (?:public )?<license>
nasa-1.3          nasa             nasa open source agreement
ftl               freetype         freetype (?:project )?<license>
ijg               jpeg             independent jpeg group (?:s )?<license>
imagemagick       imagemagick      imagemagick <license>
cern-ohl          cern             cern (?:open hardware <license>|ohl)
hippocratic       hippocratic      hippocratic <license>
polyform-noncommercial   polyform  polyform noncommercial
polyform-small-business  polyform  polyform small business
commons-clause    commons          commons clause <license> condition|with (?:the )?commons clause
odbl-1.0          database,odbl    open database <license>|odbl
odc-by-1.0        commons,odc      open data commons attribution <license>|odc by
pddl-1.0          dedication       public domain dedication and <license>
ogl               government       open government <license>
etalab-2.0        ouverte,etalab   licence ouverte|etalab 2 0
opl               publication      open publication <license>
lal               art              free art <license>|licence art libre
openrail          openrail,rail    (?:creativeml |bigscience )?(?:openrail(?: m)?|open rail m)
llama             llama            llama [234](?: [0-9])? community <license>
cc                commons          creative commons (?:<license>d?|lizenz)|licen(?:ce|cia) (?:de )?creative commons
classpath-exception  classpath     classpath exception
gcc-exception     gcc              gcc runtime library exception
llvm-exception    llvm             llvm exceptions?
"""

# Statements that waive or reserve rights without naming a licence.
_STATEMENT_RULES = """
public-domain     domain           (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain     domain           this (?:work|file|code|software|text|image) is in the public domain
public-domain     restrictions     no known copyright restrictions
public-domain     gemeinfrei       ist gemeinfrei
public-domain     domaine          est dans le domaine public
all-rights-reserved  reserved      all rights reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  droits        tous droits r(?:é|É|e)serv(?:é|É|e)s
all-rights-reserved  reservados    todos los derechos reservados|reservados todos los derechos
all-rights-reserved  reservados    todos os direitos reservados
all-rights-reserved  riservati     tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
proprietary       proprietary      proprietary and confidential|confidential and proprietary
proprietary       prohibited       unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:[^ ]+ ){0,8}?is (?:strictly )?prohibited
proprietary       reproduced       no part of this (?:publication|book|work|document|website) may be reproduced
proprietary       rewritten        may not be published broadcast rewritten or redistributed
proprietary       agreement        end user <license> agreement
non-commercial    commercial,noncommercial  for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
non-commercial    commercial       commercial use is (?:strictly )?(?:prohibited|not (?:allowed|permitted))
research-only     research         for (?:academic )?research (?:use|purposes) only
"""

# Creative Commons licences: the abbreviation and full-name pattern for each combination of terms.
_CC_TERMS = {
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:s|atives|ative works)",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:s|atives|ative works)",
    "by-sa": "attribution share ?alike",
    "by": "attribution",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0", "")

_PHRASE_RULES = """
mit               mit              mit license
apache            apache           apache license
gpl               license          general public license
"""


def _parse_rules(table: str, kind: str, confidence: float) -> list[Rule]:
    for placeholder, replacement in _PLACEHOLDER_PATTERNS.items():
        table = table.replace(placeholder, replacement)
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Rule(label, kind, tuple(keywords.split(",")), pattern, confidence)
        for label, keywords, pattern in lines
    ]


def _build_cc_rules() -> list[Rule]:
    rules = []
    for terms, long_form in _CC_TERMS.items():
        abbrev = terms.replace("-", " ")
        name = f"(?:(?:cc|creative commons|creativecommons org licenses) {abbrev}|(?:creative commons|cc) {long_form})"
        for version in _CC_VERSIONS:
            version_suffix = (
                f" (?:licen[cs]e )?{_PLACEHOLDER_PATTERNS['<v>']}{version.replace('.', ' ')}"
                if version
                else ""
            )
            label = f"cc-{terms}-{version}".rstrip("-")
            keywords = ("cc", "commons", "creativecommons")
            rules.append(
                Rule(
                    label,
                    "version" if version else "name",
                    keywords,
                    name + version_suffix,
                    0.9 if version else 0.7,
                )
            )
    return rules


PHRASE = "phrase"
"""Rule kind for simple phrase matches on the names of the three most common licences."""

RULES = (
    *_parse_rules(_TEXT_RULES, "text", 1.0),
    *_parse_rules(_URL_RULES, "address", 0.95),
    *_parse_rules(_VERSION_RULES, "version", 0.9),
    *_build_cc_rules(),
    *_parse_rules(_NAME_RULES, "name", 0.75),
    *_parse_rules(_STATEMENT_RULES, "statement", 0.6),
    *_parse_rules(_PHRASE_RULES, PHRASE, 0.5),
)
"""All rules, in descending priority order."""
