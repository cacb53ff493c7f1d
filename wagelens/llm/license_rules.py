"""License detection rules that match license names, notices, URLs and distinctive clauses.

Patterns match whole words in normalized text: lowercased, with each run of punctuation or
whitespace collapsed to a single space, so "GPL-2.0+" becomes ``gpl 2 0``. A rule runs only on texts
that contain one of its keywords as a whole word, so every match of its pattern must include one.
Ties are broken by the order in which rules are defined here.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule: license label, priority, prefilter keywords and regex pattern."""

    label: str
    priority: int
    keywords: str
    pattern: str


# Match priorities, from the weakest evidence (a generic hint) to the strongest (verbatim text).
HINT = 30
FAMILY = 50
NAME = 70
VERSION = 80
ADDRESS = 90
WORDING = 100
MAX_PRIORITY = WORDING

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_JOINED_VERSION_PREFIX = rf"(?: {_VERSION_PREFIX}|v?)"
_GPL = rf"(?:gnu )?(?:general public {_LICENSE}(?: gpl)?|gpl)"
_LGPL = (
    rf"(?:gnu )?(?:(?:lesser|library) (?:general public {_LICENSE}|gpl)(?: lgpl)?|lgpl)"
)
_AGPL = rf"(?:gnu )?(?:affero (?:general public {_LICENSE}|gpl)(?: agpl)?|agpl)"
_GFDL = rf"(?:gnu )?(?:free documentation {_LICENSE}|g?fdl)"
_FSF = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = rf"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_CC = "creative commons attribution"
_CC_SITE = "creativecommons org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives?)(?: works)?"
_OSI = "opensource org licenses?"
_SPDX = "spdx license identifier"

_PERMISSIVE = (
    Rule("mit", NAME, "mit expat", rf"(?:mit|expat)(?: style)? {_LICENSE}d?"),
    Rule(
        "mit",
        NAME,
        "mit",
        rf"(?:{_LICENSE}d|released|distributed|available) under (?:the )?mit",
    ),
    Rule("mit", NAME, "mit", rf"(?:{_SPDX}|licencia|licença|licenza|sous licence) mit"),
    Rule("mit", NAME, "mit", "unter der mit lizenz"),
    Rule("mit", ADDRESS, "mit", rf"{_OSI} mit(?! 0)|mit license org"),
    Rule(
        "mit",
        WORDING,
        "hereby",
        "permission is hereby granted free of charge to any person"
        " obtaining a copy of this software",
    ),
    Rule(
        "mit",
        WORDING,
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    Rule(
        "mit-0", VERSION, "mit", rf"mit no attribution|mit 0 {_LICENSE}|{_SPDX} mit 0"
    ),
    Rule("x11", NAME, "x11", rf"(?:mit )?x11 {_LICENSE}|{_SPDX} x11"),
    Rule(
        "x11",
        WORDING,
        "consortium",
        "name of the x consortium shall not be used in advertising",
    ),
    Rule("isc", NAME, "isc", rf"isc {_LICENSE}|{_SPDX} isc"),
    Rule("isc", ADDRESS, "isc", rf"{_OSI} isc"),
    Rule(
        "isc",
        WORDING,
        "fee",
        "for any purpose with or without fee is hereby granted provided",
    ),
    Rule(
        "0bsd", VERSION, "0bsd bsd", "0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause"
    ),
    Rule("bsd", FAMILY, "bsd", rf"bsd(?: style| like)? {_LICENSE}d?"),
    Rule(
        "bsd",
        NAME,
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    Rule("bsd-1-clause", VERSION, "bsd", "bsd (?:1|one) clause|(?:1|one) clause bsd"),
    Rule("bsd-2-clause", VERSION, "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    Rule(
        "bsd-2-clause",
        VERSION,
        "bsd freebsd",
        rf"(?:simplified bsd|freebsd) {_LICENSE}",
    ),
    Rule("bsd-2-clause-patent", VERSION, "bsd", "bsd 2 clause (?:plus )?patent"),
    Rule(
        "bsd-3-clause", VERSION, "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"
    ),
    Rule("bsd-3-clause", VERSION, "bsd", rf"(?:new|modified|revised) bsd {_LICENSE}"),
    Rule(
        "bsd-3-clause",
        WORDING,
        "endorse",
        r"neither the name of (?:\S+ ){1,12}?nor the names of"
        " (?:its|their) contributors may be used to endorse",
    ),
    Rule(
        "bsd-3-clause-clear",
        VERSION,
        "bsd",
        rf"bsd 3 clause clear|clear bsd {_LICENSE}",
    ),
    Rule("bsd-4-clause", VERSION, "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    Rule("bsd-4-clause", VERSION, "bsd", rf"(?:original|old) bsd {_LICENSE}"),
    Rule(
        "bsd-4-clause",
        WORDING,
        "advertising",
        "all advertising materials mentioning features",
    ),
    Rule("apache", FAMILY, "apache", rf"apache (?:software |style )?{_LICENSE}d?"),
    Rule(
        "apache-1.0",
        VERSION,
        "apache",
        rf"apache (?:(?:software )?{_LICENSE} )?{_VERSION_PREFIX}1 0",
    ),
    Rule(
        "apache-1.1",
        VERSION,
        "apache",
        rf"apache (?:(?:software )?{_LICENSE} )?{_VERSION_PREFIX}1 1",
    ),
    Rule(
        "apache-2",
        VERSION,
        "apache",
        rf"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    Rule(
        "apache-2",
        VERSION,
        "apache apache2 apachev2",
        rf"apache{_JOINED_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?",
    ),
    Rule(
        "apache-2",
        VERSION,
        "apache",
        rf"(?:{_SPDX}|{_LICENSE}|licencia|under(?: the)?) apache 2 0",
    ),
    Rule("apache-2", ADDRESS, "apache", "apache org licenses license 2 0"),
    Rule(
        "apache-2",
        WORDING,
        "asf",
        "licensed to the apache software foundation asf under one",
    ),
    Rule("zlib", NAME, "zlib", rf"zlib(?: libpng)? {_LICENSE}|{_SPDX} zlib"),
    Rule(
        "zlib",
        WORDING,
        "misrepresented",
        "origin of this software must not be misrepresented",
    ),
    Rule("libpng", NAME, "libpng", rf"libpng {_LICENSE}|{_SPDX} libpng"),
    Rule(
        "bsl-1.0",
        NAME,
        "boost bsl",
        rf"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?|bsl 1 0",
    ),
    Rule("bsl-1.0", ADDRESS, "boost", "boost org license 1 0"),
    Rule(
        "python-2.0",
        NAME,
        "python psf",
        rf"(?:python software foundation|psf) {_LICENSE}",
    ),
    Rule("python-2.0", VERSION, "spdx", rf"{_SPDX} (?:python|psf) 2 0"),
    Rule(
        "php-3",
        NAME,
        "php",
        rf"php {_LICENSE} {_VERSION_PREFIX}3|version 3 01? of the php {_LICENSE}",
    ),
    Rule("php-3", ADDRESS, "php", "php net license 3 01?"),
    Rule("zend-2.0", NAME, "zend", rf"zend (?:engine )?{_LICENSE}"),
    Rule("ruby", NAME, "ruby", rf"ruby(?: s)? {_LICENSE}|same terms as ruby"),
    Rule("perl", NAME, "perl", "same terms as (?:the )?perl(?: 5)?(?: itself)?"),
    Rule(
        "artistic",
        FAMILY,
        "artistic",
        rf"(?:under|of) the (?:perl )?artistic {_LICENSE}",
    ),
    Rule(
        "artistic-1.0",
        VERSION,
        "artistic",
        rf"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0",
    ),
    Rule(
        "artistic-2.0",
        VERSION,
        "artistic",
        rf"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0",
    ),
    Rule(
        "postgresql", NAME, "postgresql", rf"postgresql {_LICENSE}|{_SPDX} postgresql"
    ),
    Rule("openssl", NAME, "openssl ssleay", rf"(?:openssl|ssleay) {_LICENSE}"),
    Rule(
        "openssl",
        WORDING,
        "openssl",
        "includes software developed by the openssl project",
    ),
    Rule("openldap", NAME, "openldap oldap", rf"openldap public {_LICENSE}|oldap 2 \d"),
    Rule(
        "ncsa",
        NAME,
        "ncsa",
        rf"(?:university of illinois )?ncsa (?:open source )?{_LICENSE}",
    ),
    Rule("curl", NAME, "curl", rf"under the curl {_LICENSE}|{_SPDX} curl"),
    Rule("icu", NAME, "icu", rf"icu {_LICENSE}"),
    Rule(
        "unicode", NAME, "unicode", rf"unicode (?:inc )?{_LICENSE}|unicode dfs 201[56]"
    ),
    Rule("unicode", ADDRESS, "unicode", "unicode org (?:copyright html|license txt)"),
    Rule(
        "w3c",
        NAME,
        "w3c",
        rf"w3c software (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    Rule("w3c", ADDRESS, "w3", r"w3 org consortium legal (?:\d+ )?copyright software"),
    Rule("afl", FAMILY, "academic", rf"academic free {_LICENSE}"),
    Rule(
        "afl-2.1",
        VERSION,
        "academic afl",
        rf"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    Rule(
        "afl-3.0",
        VERSION,
        "academic afl",
        rf"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    Rule(
        "ecl-2.0", NAME, "educational ecl", rf"educational community {_LICENSE}|ecl 2 0"
    ),
    Rule("edl-1.0", NAME, "eclipse", rf"eclipse distribution {_LICENSE}"),
    Rule("efl-2.0", NAME, "eiffel", rf"eiffel forum {_LICENSE}"),
    Rule(
        "upl-1.0", NAME, "permissive upl", rf"universal permissive {_LICENSE}|upl 1 0"
    ),
    Rule(
        "blueoak-1.0.0",
        NAME,
        "oak blueoak",
        rf"blue oak model {_LICENSE}|blueoak 1 0 0",
    ),
    Rule(
        "mulanpsl",
        NAME,
        "mulan mulanpsl",
        rf"mulan ?psl|mulan permissive software {_LICENSE}",
    ),
    Rule(
        "ms-pl",
        NAME,
        "microsoft pl",
        rf"microsoft public {_LICENSE}|(?:{_SPDX}|under the) ms pl",
    ),
    Rule("zpl", NAME, "zope zpl", rf"zope public {_LICENSE}|zpl 2 [01]"),
    Rule(
        "hpnd",
        NAME,
        "historical hpnd",
        "historical permission notice and disclaimer|hpnd",
    ),
    Rule("ftl", NAME, "freetype", rf"freetype (?:project )?{_LICENSE}"),
    Rule("ijg", NAME, "jpeg", rf"independent jpeg group(?: s)? {_LICENSE}"),
    Rule("imagemagick", NAME, "imagemagick", rf"imagemagick {_LICENSE}"),
    Rule("info-zip", NAME, "zip", rf"info zip {_LICENSE}"),
    Rule("ntp", NAME, "ntp", rf"ntp {_LICENSE}"),
    Rule("tcl", NAME, "tcl", rf"tcl(?: tk)? {_LICENSE}"),
    Rule("vim", NAME, "vim", rf"vim {_LICENSE}|same terms as vim"),
    Rule("json", WORDING, "evil", "the software shall be used for good not evil"),
    Rule("beerware", NAME, "beer beerware", rf"beer ?ware {_LICENSE}"),
    Rule(
        "beerware", WORDING, "beer", "stuff is worth it you can buy me a beer in return"
    ),
    Rule(
        "fsfap",
        WORDING,
        "royalty",
        "permitted in any medium without royalty provided the",
    ),
    Rule(
        "fsful", WORDING, "unlimited", "foundation gives unlimited permission to copy"
    ),
)

_GNU = (
    Rule("gpl", FAMILY, "gnu", rf"gnu (?:general )?public {_LICENSE}|gnu gpl"),
    Rule(
        "gpl", FAMILY, "gpl", rf"gpl {_LICENSE}d?|under (?:the )?(?:terms of the )?gpl"
    ),
    Rule(
        "gpl",
        FAMILY,
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    Rule(
        "gpl-1",
        VERSION,
        "general gpl gpl1 gplv1",
        rf"{_GPL}{_FSF}{_JOINED_VERSION_PREFIX}1(?: 0)?",
    ),
    Rule(
        "gpl-2",
        VERSION,
        "general gpl gpl2 gplv2",
        rf"{_GPL}{_FSF}{_JOINED_VERSION_PREFIX}2(?: 0)?",
    ),
    Rule(
        "gpl-2-or-later",
        VERSION,
        "later newer",
        rf"{_GPL}{_FSF}{_JOINED_VERSION_PREFIX}2(?: 0)?{_OR_LATER}",
    ),
    Rule("gpl-2", VERSION, "gnu", rf"version 2 of the gnu general public {_LICENSE}"),
    Rule("gpl-2", ADDRESS, "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    Rule(
        "gpl-3",
        VERSION,
        "general gpl gpl3 gplv3",
        rf"{_GPL}{_FSF}{_JOINED_VERSION_PREFIX}3(?: 0)?",
    ),
    Rule(
        "gpl-3-or-later",
        VERSION,
        "later newer",
        rf"{_GPL}{_FSF}{_JOINED_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    Rule("gpl-3", VERSION, "gnu", rf"version 3 of the gnu general public {_LICENSE}"),
    Rule("gpl-3", ADDRESS, "gnu", "gnu org licenses gpl 3 0"),
    Rule("lgpl", FAMILY, "lesser library lgpl", _LGPL),
    Rule(
        "lgpl-2",
        VERSION,
        "lesser library lgpl lgpl2 lgplv2",
        rf"{_LGPL}{_FSF}{_JOINED_VERSION_PREFIX}2(?: 0)?",
    ),
    Rule(
        "lgpl-2-or-later",
        VERSION,
        "later newer",
        rf"{_LGPL}{_FSF}{_JOINED_VERSION_PREFIX}2(?: 0)?{_OR_LATER}",
    ),
    Rule(
        "lgpl-2.1",
        VERSION,
        "lesser library lgpl lgpl2 lgplv2",
        rf"{_LGPL}{_FSF}{_JOINED_VERSION_PREFIX}2 1",
    ),
    Rule(
        "lgpl-2.1-or-later",
        VERSION,
        "later newer",
        rf"{_LGPL}{_FSF}{_JOINED_VERSION_PREFIX}2 1{_OR_LATER}",
    ),
    Rule("lgpl-2.1", ADDRESS, "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    Rule(
        "lgpl-3",
        VERSION,
        "lesser library lgpl lgpl3 lgplv3",
        rf"{_LGPL}{_FSF}{_JOINED_VERSION_PREFIX}3(?: 0)?",
    ),
    Rule(
        "lgpl-3-or-later",
        VERSION,
        "later newer",
        rf"{_LGPL}{_FSF}{_JOINED_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    Rule("lgpl-3", ADDRESS, "lgpl", "gnu org licenses lgpl 3 0"),
    Rule("agpl", FAMILY, "affero agpl", _AGPL),
    Rule(
        "agpl-1",
        VERSION,
        "affero agpl agpl1 agplv1",
        rf"{_AGPL}{_JOINED_VERSION_PREFIX}1(?: 0)?",
    ),
    Rule(
        "agpl-3",
        VERSION,
        "affero agpl agpl3 agplv3",
        rf"{_AGPL}{_FSF}{_JOINED_VERSION_PREFIX}3(?: 0)?",
    ),
    Rule(
        "agpl-3-or-later",
        VERSION,
        "later newer",
        rf"{_AGPL}{_FSF}{_JOINED_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    Rule("agpl-3", ADDRESS, "agpl", "gnu org licenses agpl 3 0"),
    Rule(
        "gfdl",
        FAMILY,
        "documentation gfdl",
        rf"(?:gnu )?free documentation {_LICENSE}|gfdl",
    ),
    Rule(
        "gfdl",
        NAME,
        "invariant",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    Rule(
        "gfdl-1.1", VERSION, "documentation gfdl fdl", rf"{_GFDL} {_VERSION_PREFIX}1 1"
    ),
    Rule(
        "gfdl-1.2", VERSION, "documentation gfdl fdl", rf"{_GFDL} {_VERSION_PREFIX}1 2"
    ),
    Rule(
        "gfdl-1.3", VERSION, "documentation gfdl fdl", rf"{_GFDL} {_VERSION_PREFIX}1 3"
    ),
    Rule("classpath-exception", NAME, "classpath", "classpath exception"),
    Rule("gcc-exception", NAME, "gcc", "gcc (?:runtime library )?exception"),
    Rule("llvm-exception", NAME, "llvm", "with (?:the )?llvm exceptions?"),
    Rule(
        "autoconf-exception",
        NAME,
        "autoconf",
        "autoconf (?:configure script )?exception",
    ),
    Rule(
        "bison-exception",
        WORDING,
        "bison",
        "contains part or all of the bison parser skeleton",
    ),
    Rule("font-exception", NAME, "font", "with (?:the |a )?font exception"),
    Rule("linux-syscall-note", NAME, "syscall", "with linux syscall note"),
    Rule(
        "wxwindows",
        NAME,
        "wxwindows wxwidgets",
        rf"wxwi(?:ndow|dget)s (?:library )?{_LICENSE}",
    ),
)

_RECIPROCAL = (
    Rule("mpl", FAMILY, "mozilla mpl", rf"mozilla public {_LICENSE}|mpl {_LICENSE}d?"),
    Rule(
        "mpl-1.0",
        VERSION,
        "mozilla mpl",
        rf"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0",
    ),
    Rule(
        "mpl-1.1",
        VERSION,
        "mozilla mpl",
        rf"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    Rule(
        "mpl-2.0",
        VERSION,
        "mozilla mpl",
        rf"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    Rule("mpl-2.0", ADDRESS, "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    Rule(
        "mpl-2.0",
        WORDING,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    Rule("npl", NAME, "netscape", rf"netscape public {_LICENSE}"),
    Rule("epl", FAMILY, "eclipse", rf"eclipse public {_LICENSE}"),
    Rule(
        "epl-1.0",
        VERSION,
        "eclipse epl",
        rf"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    Rule("epl-1.0", ADDRESS, "eclipse", "eclipse org legal epl v10"),
    Rule(
        "epl-2.0",
        VERSION,
        "eclipse epl",
        rf"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    Rule("epl-2.0", ADDRESS, "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    Rule("cpl-1.0", NAME, "common cpl", rf"common public {_LICENSE}|cpl 1 0"),
    Rule(
        "cpal-1.0",
        NAME,
        "attribution cpal",
        rf"common public attribution {_LICENSE}|cpal 1 0",
    ),
    Rule("ipl-1.0", NAME, "ibm", rf"ibm public {_LICENSE}"),
    Rule(
        "cddl",
        FAMILY,
        "distribution cddl",
        rf"common development and distribution {_LICENSE}|cddl",
    ),
    Rule(
        "cddl-1.0",
        VERSION,
        "distribution cddl",
        rf"(?:and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    Rule(
        "cddl-1.1",
        VERSION,
        "distribution cddl",
        rf"(?:and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    Rule("spl-1.0", NAME, "sun", rf"sun public {_LICENSE}"),
    Rule(
        "sissl", NAME, "sun sissl", rf"sun industry standards source {_LICENSE}|sissl"
    ),
    Rule("eupl", FAMILY, "european eupl", rf"european union public {_LICENSE}|eupl"),
    Rule(
        "eupl-1.1",
        VERSION,
        "union eupl",
        rf"(?:union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    Rule(
        "eupl-1.2",
        VERSION,
        "union eupl",
        rf"(?:union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    Rule("cecill", FAMILY, "cecill", "cecill"),
    Rule(
        "cecill-2",
        VERSION,
        "cecill",
        rf"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2(?: [01])?",
    ),
    Rule("cecill-b", VERSION, "cecill", "cecill b"),
    Rule("cecill-c", VERSION, "cecill", "cecill c"),
    Rule(
        "osl-2.1",
        VERSION,
        "software osl",
        rf"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}2 1",
    ),
    Rule(
        "osl-3.0",
        VERSION,
        "software osl",
        rf"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    Rule(
        "ms-rl",
        NAME,
        "reciprocal rl",
        rf"microsoft reciprocal {_LICENSE}|{_SPDX} ms rl",
    ),
    Rule("rpl", NAME, "reciprocal", rf"reciprocal public {_LICENSE}"),
    Rule("rpsl", NAME, "realnetworks", rf"realnetworks public source {_LICENSE}"),
    Rule("apsl", NAME, "apple apsl", rf"apple public source {_LICENSE}|apsl [12] \d"),
    Rule("qpl-1.0", NAME, "q qpl", rf"q public {_LICENSE}|qpl 1 0"),
    Rule("lppl", NAME, "latex lppl", rf"latex project public {_LICENSE}|lppl"),
    Rule("lpl", NAME, "lucent", rf"lucent public {_LICENSE}"),
    Rule("erlpl-1.1", NAME, "erlang", rf"erlang public {_LICENSE}"),
    Rule("nasa-1.3", NAME, "nasa", "nasa open source agreement"),
    Rule("nokia", NAME, "nokia", rf"nokia open source {_LICENSE}"),
    Rule("sleepycat", NAME, "sleepycat", rf"sleepycat (?:public )?{_LICENSE}"),
    Rule("watcom-1.0", NAME, "watcom", rf"open watcom public {_LICENSE}"),
    Rule("cal-1.0", NAME, "autonomy", rf"cryptographic autonomy {_LICENSE}"),
    Rule("parity", NAME, "parity", rf"parity public {_LICENSE}"),
    Rule("cern-ohl", NAME, "cern", rf"cern (?:open hardware {_LICENSE}|ohl)"),
    Rule("tapr-ohl", NAME, "tapr", rf"tapr (?:open hardware {_LICENSE}|ohl)"),
    Rule("solderpad", NAME, "solderpad", rf"solderpad (?:hardware )?{_LICENSE}"),
)

_CREATIVE_COMMONS = (
    Rule("cc", FAMILY, "commons", rf"creative commons (?:{_LICENSE}d?|lizenz)"),
    Rule(
        "cc",
        FAMILY,
        "commons",
        "(?:licence|licencia|licença|licenza) (?:de )?creative commons",
    ),
    Rule(
        "cc-by",
        NAME,
        "cc",
        rf"cc by (?:[1-4] [05]|{_LICENSE})|under (?:an? |the )?cc by(?! (?:nc|nd|sa))",
    ),
    Rule("cc-by", NAME, "commons", _CC),
    Rule(
        "cc-by",
        NAME,
        "commons",
        "creative commons (?:namensnennung|reconocimiento|atribución)",
    ),
    Rule("cc-by", ADDRESS, "creativecommons", rf"{_CC_SITE} by"),
    Rule("cc-by-sa", NAME, "cc", "cc by sa"),
    Rule("cc-by-sa", NAME, "commons", rf"{_CC} {_SA}"),
    Rule(
        "cc-by-sa",
        VERSION,
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    Rule(
        "cc-by-sa", VERSION, "partage", "attribution partage dans les mêmes conditions"
    ),
    Rule(
        "cc-by-sa",
        VERSION,
        "compartir compartirigual",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    Rule("cc-by-sa", ADDRESS, "creativecommons", rf"{_CC_SITE} by sa"),
    Rule("cc-by-nd", NAME, "cc", "cc by nd"),
    Rule("cc-by-nd", NAME, "commons", rf"{_CC} {_ND}"),
    Rule(
        "cc-by-nd", VERSION, "namensnennung", "namensnennung keine bearbeitung(?:en)?"
    ),
    Rule("cc-by-nd", ADDRESS, "creativecommons", rf"{_CC_SITE} by nd"),
    Rule("cc-by-nc", NAME, "cc", "cc by nc"),
    Rule("cc-by-nc", NAME, "commons", rf"{_CC} {_NC}"),
    Rule("cc-by-nc", VERSION, "namensnennung", "namensnennung nicht ?kommerziell"),
    Rule(
        "cc-by-nc", VERSION, "commerciale", "attribution pas d utilisation commerciale"
    ),
    Rule(
        "cc-by-nc",
        VERSION,
        "comercial nocomercial",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    Rule("cc-by-nc", ADDRESS, "creativecommons", rf"{_CC_SITE} by nc"),
    Rule("cc-by-nc-sa", NAME, "cc", "cc by nc sa"),
    Rule("cc-by-nc-sa", NAME, "commons", rf"{_CC} {_NC} {_SA}"),
    Rule("cc-by-nc-sa", ADDRESS, "creativecommons", rf"{_CC_SITE} by nc sa"),
    Rule("cc-by-nc-nd", NAME, "cc", "cc by nc nd"),
    Rule("cc-by-nc-nd", NAME, "commons", rf"{_CC} {_NC} {_ND}"),
    Rule("cc-by-nc-nd", ADDRESS, "creativecommons", rf"{_CC_SITE} by nc nd"),
    Rule("cc0", NAME, "cc0 zero", "cc0(?: 1 0)?|(?:creative commons|cc) zero"),
    Rule("cc0", ADDRESS, "creativecommons", "creativecommons org publicdomain zero"),
    Rule(
        "cc0",
        WORDING,
        "waived",
        "waived all copyright and related or neighbou?ring rights",
    ),
    Rule(
        "public-domain",
        ADDRESS,
        "creativecommons",
        "creativecommons org publicdomain mark",
    ),
)

_DATA_FONTS_AND_ART = (
    Rule("odbl", NAME, "database odbl", rf"open database {_LICENSE}|odbl"),
    Rule(
        "odc-by",
        NAME,
        "commons odc",
        rf"open data commons attribution {_LICENSE}|odc by",
    ),
    Rule("odc-by", ADDRESS, "opendatacommons", "opendatacommons org licenses by"),
    Rule(
        "pddl",
        NAME,
        "dedication pddl",
        rf"public domain dedication and {_LICENSE}|odc pddl|pddl 1 0",
    ),
    Rule(
        "cdla-permissive",
        NAME,
        "permissive",
        rf"(?:data {_LICENSE} agreement|cdla) permissive",
    ),
    Rule(
        "cdla-sharing", NAME, "sharing", rf"(?:data {_LICENSE} agreement|cdla) sharing"
    ),
    Rule("c-uda", NAME, "computational", "computational use of data agreement"),
    Rule("o-uda", NAME, "agreement", "open use of data agreement"),
    Rule("ogl-uk", NAME, "government", rf"open government {_LICENSE}"),
    Rule("ogl-canada", NAME, "government", rf"open government {_LICENSE} canada"),
    Rule("open-parliament", NAME, "parliament", rf"open parliament {_LICENSE}"),
    Rule("etalab", NAME, "ouverte etalab", "licence ouverte|etalab 2 0"),
    Rule(
        "dl-de", NAME, "datenlizenz dl", "datenlizenz deutschland|dl de (?:by|zero) 2 0"
    ),
    Rule("nlod", NAME, "norwegian", rf"norwegian {_LICENSE} for open government data"),
    Rule("iodl", NAME, "italian", rf"italian open data {_LICENSE}"),
    Rule("ofl", NAME, "font ofl", rf"(?:sil )?open font {_LICENSE}|sil ofl|ofl 1 [01]"),
    Rule(
        "ofl", ADDRESS, "sil openfontlicense", "scripts sil org ofl|openfontlicense org"
    ),
    Rule("ubuntu-font", NAME, "ubuntu", rf"ubuntu font {_LICENSE}"),
    Rule("ipa-font", NAME, "ipa", rf"ipa font {_LICENSE}"),
    Rule(
        "bitstream-vera", NAME, "bitstream", rf"bitstream vera (?:fonts? )?{_LICENSE}"
    ),
    Rule("free-art", NAME, "art", rf"free art {_LICENSE}|licence art libre"),
    Rule("open-publication", NAME, "publication", rf"open publication {_LICENSE}"),
    Rule("open-game", NAME, "game gaming", rf"open gam(?:e|ing) {_LICENSE}"),
    Rule("design-science", NAME, "science", rf"design science {_LICENSE}"),
)

_PUBLIC_DOMAIN = (
    Rule("unlicense", NAME, "unlicense", rf"(?:the|{_SPDX}) unlicense"),
    Rule("unlicense", ADDRESS, "unlicense", "unlicense org"),
    Rule(
        "unlicense",
        WORDING,
        "unencumbered",
        "unencumbered software released into the public domain",
    ),
    Rule("wtfpl", NAME, "wtfpl", "wtfpl"),
    Rule("wtfpl", WORDING, "public", rf"do what the \S+ you want to public {_LICENSE}"),
    Rule(
        "blessing", WORDING, "blessing", "in place of a legal notice here is a blessing"
    ),
    Rule(
        "public-domain",
        NAME,
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    Rule("public-domain", FAMILY, "domain", r"this \w+ is in the public domain"),
    Rule("public-domain", FAMILY, "copyright", "no known copyright restrictions"),
    Rule(
        "us-government-work",
        NAME,
        "government",
        "work of the (?:united states|u s) (?:federal )?government",
    ),
)

_RESTRICTED = (
    Rule("busl-1.1", NAME, "business busl", rf"business source {_LICENSE}|busl 1 1"),
    Rule("sspl-1.0", NAME, "server sspl", rf"server side public {_LICENSE}|sspl"),
    Rule("elastic", NAME, "elastic", rf"elastic {_LICENSE}|{_SPDX} elastic 2 0"),
    Rule("fsl", NAME, "functional", rf"functional source {_LICENSE}"),
    Rule(
        "commons-clause", NAME, "clause", rf"commons clause(?: {_LICENSE} condition)?"
    ),
    Rule("confluent-community", NAME, "confluent", rf"confluent community {_LICENSE}"),
    Rule("rsal", NAME, "redis", rf"redis source available {_LICENSE}"),
    Rule("polyform-noncommercial", NAME, "polyform", rf"polyform {_NC}"),
    Rule("polyform-small-business", NAME, "polyform", "polyform small business"),
    Rule("polyform-shield", NAME, "polyform", "polyform shield"),
    Rule("polyform-strict", NAME, "polyform", "polyform strict"),
    Rule("prosperity", NAME, "prosperity", rf"prosperity public {_LICENSE}"),
    Rule("hippocratic", NAME, "hippocratic", rf"hippocratic {_LICENSE}"),
    Rule("anti-996", NAME, "996", rf"anti 996 {_LICENSE}"),
    Rule("aladdin", NAME, "aladdin", rf"aladdin free public {_LICENSE}"),
    Rule(
        "openrail",
        NAME,
        "openrail rail",
        rf"openrail(?: m)?|open rail (?:m|{_LICENSE})",
    ),
    Rule("eula", FAMILY, "agreement eula", rf"end user {_LICENSE} agreement|eula"),
    Rule(
        "non-commercial",
        HINT,
        "only",
        rf"for (?:personal (?:and |or )?)?{_NC} (?:use|purposes) only",
    ),
    Rule(
        "non-commercial",
        HINT,
        "commercial",
        "commercial use is (?:strictly )?(?:prohibited|forbidden)",
    ),
    Rule(
        "research-only",
        HINT,
        "research academic",
        "for (?:academic|research) (?:use|purposes) only",
    ),
    Rule(
        "no-redistribution",
        FAMILY,
        "permission",
        r"may not be (?:\w+ ){1,8}?without (?:\w+ ){0,4}?permission",
    ),
    Rule(
        "no-redistribution",
        FAMILY,
        "reproduced",
        r"no part of this \w+ may be reproduced",
    ),
    Rule(
        "no-text-mining",
        FAMILY,
        "mining",
        r"text and data mining (?:\w+ ){0,6}?(?:prohibited|reserved)",
    ),
    Rule(
        "no-text-mining",
        FAMILY,
        "mining",
        "rights (?:are )?reserved including (?:those )?for text and data mining",
    ),
    Rule(
        "proprietary",
        FAMILY,
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    Rule(
        "proprietary",
        FAMILY,
        "copying",
        r"unauthori[sz]ed copying (?:\w+ ){0,8}?strictly prohibited",
    ),
    Rule("all-rights-reserved", HINT, "reserved", "all rights (?:are )?reserved"),
    Rule("all-rights-reserved", HINT, "vorbehalten", "alle rechte vorbehalten"),
    Rule(
        "all-rights-reserved",
        HINT,
        "droits",
        "tous (?:les )?droits (?:réservés|reserves)",
    ),
    Rule("all-rights-reserved", HINT, "derechos", "todos los derechos reservados"),
    Rule("all-rights-reserved", HINT, "direitos", "todos os direitos reservados"),
    Rule("all-rights-reserved", HINT, "diritti", "tutti i diritti (?:sono )?riservati"),
    Rule("all-rights-reserved", HINT, "voorbehouden", "alle rechten voorbehouden"),
    Rule("some-rights-reserved", HINT, "reserved", "some rights reserved"),
)

RULES = (
    *_PERMISSIVE,
    *_GNU,
    *_RECIPROCAL,
    *_CREATIVE_COMMONS,
    *_DATA_FONTS_AND_ART,
    *_PUBLIC_DOMAIN,
    *_RESTRICTED,
)
