"""Licence detection rules, in priority order.

A pattern is a regular expression over lowercase words joined by single spaces, so "GPL-2.0+" is
normalized to ``gpl 2 0``. It must match whole words. ``@`` marks its keyword, a literal word that
every match contains. A rule is evaluated only where its keyword occurs, with a context window of
``MAX_KEYWORD_DISTANCE`` words on either side.
"""

import re
from typing import NamedTuple

MAX_KEYWORD_DISTANCE = 14


class Rule(NamedTuple):
    """A licence ``label``, a ``pattern`` that detects it, and the ``confidence`` of a match."""

    label: str
    pattern: str
    confidence: float

    @property
    def keyword(self) -> str:
        """The word marked by the pattern's single ``@``."""
        match = re.fullmatch(r"[^@]*@([a-z0-9]+)(?:$| |\( )[^@]*", self.pattern)
        if not match:
            raise ValueError(f"mark exactly one plain word with @: {self.pattern}")
        return match[1]


_LICENSE = "licen[cs]e"
_GRANTED = "(licen[cs]ed|released|distributed|available|published|provided) under( the terms of)?"
_PUBLIC = f"public {_LICENSE}"
_BY_FSF = "as published by the free software @foundation either version"
_NC = "non ?commercial"
_ND = "no ?deriv(s|atives|ative works)"
_SA = "share ?alike"


def _version_pattern(major: int, minor: int = 0) -> str:
    """Build a version regex in which the "version"/"v" prefix and a zero minor are optional."""
    return f"(version |v ?)?{major}" + (f" {minor}" if minor else "( 0)?")


# Machine-readable SPDX identifiers.
_SPDX_TAGS = [
    (
        "mit-or-apache-2",
        "@spdx license identifier (mit or apache 2 0|apache 2 0 or mit)",
    ),
    ("mit-0", "@spdx license identifier mit 0"),
    ("mit", "@spdx license identifier mit"),
    ("apache-2", "@spdx license identifier apache 2 0"),
    ("gpl-2-or-later", "@spdx license identifier gpl 2 0 or later"),
    ("gpl-3-or-later", "@spdx license identifier gpl 3 0 or later"),
    ("gpl-2", "@spdx license identifier gpl 2 0( only)?"),
    ("gpl-3", "@spdx license identifier gpl 3 0( only)?"),
    ("lgpl-2.1", "@spdx license identifier lgpl 2 1( only| or later)?"),
    ("lgpl-3", "@spdx license identifier lgpl 3 0( only| or later)?"),
    ("agpl-3", "@spdx license identifier agpl 3 0( only| or later)?"),
    ("bsd-2-clause", "@spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "@spdx license identifier bsd 3 clause"),
    ("mpl-2", "@spdx license identifier mpl 2 0"),
    ("epl-2", "@spdx license identifier epl 2 0"),
    ("isc", "@spdx license identifier isc"),
    ("zlib", "@spdx license identifier zlib"),
    ("boost-1", "@spdx license identifier bsl 1 0"),
    ("unlicense", "@spdx license identifier unlicense"),
    ("cc0", "@spdx license identifier cc0 1 0"),
]

# URLs where the licences are published.
_URLS = [
    ("cc-by-nc-sa", "@creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "@creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc", "@creativecommons org licenses by nc"),
    ("cc-by-sa", "@creativecommons org licenses by sa"),
    ("cc-by-nd", "@creativecommons org licenses by nd"),
    ("cc-by", "@creativecommons org licenses by"),
    ("cc0", "@creativecommons org publicdomain zero"),
    ("public-domain", "@creativecommons org (publicdomain mark|licenses publicdomain)"),
    ("apache-2", "@apache org licenses license 2 0"),
    ("apache-1.1", "@apache org licenses license 1 1"),
    ("agpl-3", "@gnu org licenses agpl( 3 0)?"),
    ("lgpl-2.1", "@gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3", "@gnu org licenses lgpl( 3 0)?"),
    ("gpl-2", "@gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3", "@gnu org licenses gpl 3 0"),
    ("gfdl", "@gnu org (licenses|copyleft) fdl"),
    ("mit", "@opensource org licenses? mit"),
    ("bsd-2-clause", "@opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "@opensource org licenses? bsd 3 clause"),
    ("isc", "@opensource org licenses? isc"),
    ("mpl-2", "@mozilla org (en us )?mpl 2 0"),
    ("epl-1", "@eclipse org legal epl v10"),
    ("epl-2", "@eclipse org legal epl (2 0|v20)"),
    ("boost-1", "@boost org license 1 0"),
    ("odbl", "@opendatacommons org licenses odbl"),
    ("odc-by", "@opendatacommons org licenses by"),
    ("pddl", "@opendatacommons org licenses pddl"),
    ("ofl", "scripts @sil org ofl"),
    ("unlicense", "@unlicense org"),
    ("ogl-uk", "@nationalarchives gov uk doc open government licence"),
]

# Excerpts from the licence texts and their recommended file headers.
_LICENSE_TEXTS = [
    (
        "mit",
        "permission is @hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "notice shall be included in all copies or @substantial portions of the software",
    ),
    (
        "boost-1",
        "permission is @hereby granted free of charge to any person or organization",
    ),
    (
        "ofl",
        "@hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    ("ncsa", "to deal with the software without @restriction"),
    (
        "isc",
        "distribute this software for any purpose with or without fee is @hereby granted",
    ),
    (
        "postgresql",
        "any purpose without fee and without a written agreement is @hereby granted",
    ),
    (
        "hpnd",
        "and its documentation for any purpose and without fee is @hereby granted",
    ),
    (
        "bsd-4-clause",
        "all advertising materials @mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "be used to @endorse or promote products derived from this software",
    ),
    (
        "bsd",
        "@redistribution and use in source and binary forms with or without modification",
    ),
    ("bsd", "@redistributions of source code must retain the above copyright notice"),
    (
        "bsd",
        "@redistributions in binary form must reproduce the above copyright notice",
    ),
    ("zlib", "the origin of this software must not be @misrepresented"),
    ("zlib", "altered source versions must be @plainly marked as such"),
    (
        "unlicense",
        "this is free and @unencumbered software released into the public domain",
    ),
    ("cc0", "has @waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "associated a work with this @deed has dedicated the work to the public domain",
    ),
    ("apache-2", "@apache license version 2 0 january 2004"),
    (
        "apache-2",
        "licensed to the @apache software foundation( asf)? under one or more",
    ),
    ("apache-1.1", "includes software developed by the @apache software foundation"),
    ("agpl-3", "gnu @affero general public license version 3 19 november 2007"),
    (
        "agpl",
        "gnu @affero general public license as published by( [a-z]+){4,5} version 3",
    ),
    (
        "lgpl-3",
        "gnu @lesser general public license as published by( [a-z]+){4,5} version 3",
    ),
    (
        "lgpl-2.1",
        "gnu @lesser general public license as published by( [a-z]+){4,5} version 2 1",
    ),
    (
        "lgpl-2",
        "@gnu library general public license as published by( [a-z]+){4,5} version 2",
    ),
    ("gpl-3-or-later", f"gnu general public license {_BY_FSF} 3"),
    ("gpl-2-or-later", f"gnu general public license {_BY_FSF} 2"),
    ("gpl-3", "@gnu general public license version 3 29 june 2007"),
    ("gpl-2", "@gnu general public license version 2 june 1991"),
    (
        "gfdl",
        "with no @invariant sections no front cover texts and no back cover texts",
    ),
    ("mpl-2", "if a copy of the @mpl was not distributed with this file"),
    ("mpl-2", "this source code form is @incompatible with secondary licenses"),
    ("cddl", "include this @cddl header in each file"),
    ("artistic-or-gpl", "under the same terms as @perl( 5)? itself"),
    ("openssl", "includes software developed by the @openssl project"),
    ("json", "the software shall be used for good not @evil"),
    ("beerware", "you can buy me a @beer in return"),
    ("blessing", "in place of a legal notice here is a @blessing"),
    (
        "fsf-all-permissive",
        "are permitted in any medium without @royalty provided the copyright",
    ),
    ("fsf-unlimited", "gives @unlimited permission to copy( and or)? distribute"),
    (
        "classpath-exception",
        "give you permission to link this library with independent @modules",
    ),
    ("commons-clause", f"@commons clause {_LICENSE} condition"),
]

# Multi-licensing, "or later" clauses and licence exceptions.
_COMBINATIONS = [
    (
        "mit-or-apache-2",
        f"@mit( {_LICENSE})? or( the)? apache( {_LICENSE})? {_version_pattern(2)}",
    ),
    (
        "mit-or-apache-2",
        f"@apache( {_LICENSE})? {_version_pattern(2)} or( the)? mit( {_LICENSE})?",
    ),
    ("mit-or-gpl", "dual licen[cs]ed under( the)? @mit (and|or)( the)? gpl"),
    ("bsd-or-gpl", "dual @bsd gpl"),
    ("mpl-gpl-lgpl", "@mpl 1 1 gpl 2 0 lgpl 2 1"),
    (
        "apache-2-with-llvm-exception",
        f"apache( {_LICENSE})? {_version_pattern(2)} with @llvm exceptions?",
    ),
    ("classpath-exception", "@classpath exception"),
    ("gcc-exception", "@gcc runtime library exception"),
    ("linux-syscall-note", "linux @syscall note"),
    ("openssl-exception", "@openssl (linking )?exception"),
    ("gpl-3-or-later", f"@gpl {_version_pattern(3)} or( any)? (later|newer|higher)"),
    ("gpl-2-or-later", f"@gpl {_version_pattern(2)} or( any)? (later|newer|higher)"),
    ("gpl-3-or-later", "@gplv3 or( any)? (later|newer|higher)"),
    ("gpl-2-or-later", "@gplv2 or( any)? (later|newer|higher)"),
    ("gpl-3-or-later", f"@gnu general {_PUBLIC} {_version_pattern(3)} or( any)? later"),
    ("gpl-2-or-later", f"@gnu general {_PUBLIC} {_version_pattern(2)} or( any)? later"),
]

# Licence notices and full licence names with versions.
_NOTICES = [
    ("mit", "under the @mit license"),
    ("apache-2", "@apache license version 2"),
    ("cc-by-nc-sa", "@cc by nc sa"),
    ("cc-by-nc-nd", "@cc by nc nd"),
    ("cc-by-nc", "@cc by nc"),
    ("cc-by-sa", "@cc by sa"),
    ("cc-by-nd", "@cc by nd"),
    ("cc-by", f"@cc by ([1-4] [05]|{_LICENSE})"),
    ("cc-by", f"{_GRANTED}( an?| the)? @cc by"),
    ("cc-by-nc-sa", f"(creative commons )?@attribution {_NC} {_SA}"),
    ("cc-by-nc-nd", f"(creative commons )?@attribution {_NC} {_ND}"),
    ("cc-by-nc", f"(creative commons )?@attribution {_NC}"),
    ("cc-by-sa", f"(creative commons )?@attribution {_SA}"),
    ("cc-by-nd", f"(creative commons )?@attribution {_ND}"),
    ("cc-by", "creative commons @attribution"),
    ("cc0", "creative @commons (zero|cc0|public domain dedication)"),
    ("cc0", "@cc0 1 0( universal)?"),
    ("cc-by-nc", "@namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)"),
    ("cc-by-sa", "@namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by-nd", "@namensnennung keine bearbeitung(en)?"),
    ("cc-by-nc", "@attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "@attribution partage dans les mêmes conditions"),
    ("cc-by-nd", "@attribution pas de modification"),
    ("cc-by-nc", "(atribución|reconocimiento) @nocomercial"),
    ("cc-by-sa", "(atribución|reconocimiento) @compartirigual"),
    ("mit", f"{_GRANTED}( an| the)? @mit( style)?( {_LICENSE})?"),
    ("mit-0", f"@mit no attribution( {_LICENSE})?"),
    ("apache-2", f"@apache( software)? {_LICENSE} {_version_pattern(2)}"),
    ("apache-2", f"{_GRANTED}( the)? @apache {_version_pattern(2)}"),
    ("apache-1.1", f"@apache( software)? {_LICENSE} {_version_pattern(1, 1)}"),
    ("agpl-3", f"(gnu )?@affero (general {_PUBLIC}|gpl) {_version_pattern(3)}"),
    ("lgpl-3", f"(gnu )?@lesser (general {_PUBLIC}|gpl) {_version_pattern(3)}"),
    ("lgpl-2.1", f"(gnu )?@lesser (general {_PUBLIC}|gpl) {_version_pattern(2, 1)}"),
    ("lgpl-2", f"@gnu library general {_PUBLIC}( {_version_pattern(2)})?"),
    ("gpl-3", f"@gnu ((general )?{_PUBLIC}( gpl)?|gpl) {_version_pattern(3)}"),
    ("gpl-2", f"@gnu ((general )?{_PUBLIC}( gpl)?|gpl) {_version_pattern(2)}"),
    ("gpl-1", f"@gnu ((general )?{_PUBLIC}( gpl)?|gpl) {_version_pattern(1)}"),
    ("gpl-3", f"version 3 of the @gnu general {_PUBLIC}"),
    ("gpl-2", f"version 2 of the @gnu general {_PUBLIC}"),
    ("gfdl-1.3", f"@gnu free documentation {_LICENSE} {_version_pattern(1, 3)}"),
    ("gfdl-1.2", f"@gnu free documentation {_LICENSE} {_version_pattern(1, 2)}"),
    ("bsd-4-clause", f"(4 clause|four clause|original) @bsd {_LICENSE}"),
    ("bsd-3-clause", f"(3 clause|three clause|new|modified|revised) @bsd {_LICENSE}"),
    ("bsd-2-clause", f"(2 clause|two clause|simplified) @bsd {_LICENSE}"),
    ("bsd-4-clause", "@bsd (4|four) clause"),
    ("bsd-3-clause", "@bsd (3|three) clause"),
    ("bsd-2-clause", "@bsd (2|two) clause"),
    ("0bsd", "@bsd (0|zero) clause"),
    ("bsd", f"governed by a @bsd style {_LICENSE}"),
    ("mpl-2", f"@mozilla {_PUBLIC} {_version_pattern(2)}"),
    ("mpl-1.1", f"@mozilla {_PUBLIC} {_version_pattern(1, 1)}"),
    ("epl-2", f"@eclipse {_PUBLIC} {_version_pattern(2)}"),
    ("epl-1", f"@eclipse {_PUBLIC} {_version_pattern(1)}"),
    ("eupl-1.2", f"@eupl {_version_pattern(1, 2)}"),
    ("eupl-1.1", f"@eupl {_version_pattern(1, 1)}"),
    ("artistic-2", f"@artistic {_LICENSE} {_version_pattern(2)}"),
    ("artistic-1", f"@artistic {_LICENSE} {_version_pattern(1)}"),
    ("boost-1", f"@boost software {_LICENSE}( {_version_pattern(1)})?"),
    ("isc", f"{_GRANTED}( an| the)? @isc( {_LICENSE})?"),
    ("unlicense", f"{_GRANTED}( the)? @unlicense"),
    ("elastic-2", f"@elastic {_LICENSE} {_version_pattern(2)}"),
    ("public-domain", "(released|placed|dedicated) (in|into|to) the public @domain"),
    (
        "public-domain",
        "this (work|file|code|software|image|text) is in the public @domain",
    ),
]

# Unversioned licence names and rights-reserved notices.
_NAMES = [
    ("agpl", f"(gnu )?@affero (general {_PUBLIC}|gpl)"),
    ("lgpl", f"(gnu )?@lesser (general {_PUBLIC}|gpl)"),
    ("gpl", f"@gnu ((general )?{_PUBLIC}|gpl)"),
    ("gfdl", f"@gnu free documentation {_LICENSE}"),
    ("gpl", "licence publique générale @gnu"),
    ("gpl", "licencia pública general( de)? @gnu"),
    ("mit", f"@mit( x11| expat)? {_LICENSE}d?"),
    ("mit", f"@expat {_LICENSE}"),
    ("mit", "(sous( la)? licence|bajo( la)? licencia) @mit"),
    ("mit", "unter der @mit lizenz"),
    ("x11", f"@x11 {_LICENSE}"),
    ("apache-2", f"@apache {_version_pattern(2)} {_LICENSE}d?"),
    ("apache", f"@apache( software)? {_LICENSE}d?"),
    ("bsd-2-clause", f"@freebsd {_LICENSE}"),
    ("bsd", f"@bsd( style| like)? {_LICENSE}d?"),
    ("isc", f"@isc {_LICENSE}d?"),
    ("zlib", f"@zlib( libpng)? {_LICENSE}"),
    ("mpl", f"@mozilla {_PUBLIC}"),
    ("epl", f"@eclipse {_PUBLIC}"),
    ("edl", f"@eclipse distribution {_LICENSE}"),
    ("eupl", f"european @union {_PUBLIC}"),
    ("cddl", f"common development and @distribution {_LICENSE}"),
    ("cpal", f"common public @attribution {_LICENSE}"),
    ("afl", f"@academic free {_LICENSE}"),
    ("ecl", f"@educational community {_LICENSE}"),
    ("upl", f"universal @permissive {_LICENSE}"),
    ("ms-pl", f"@microsoft {_PUBLIC}"),
    ("ms-rl", f"microsoft @reciprocal {_LICENSE}"),
    ("rpl", f"@reciprocal {_PUBLIC}"),
    ("npl", f"@netscape {_PUBLIC}"),
    ("apsl", f"@apple public source {_LICENSE}"),
    ("lppl", f"@latex project {_PUBLIC}"),
    ("zpl", f"@zope {_PUBLIC}"),
    ("erlang", f"@erlang {_PUBLIC}"),
    ("openldap", f"@openldap {_PUBLIC}"),
    ("psf", f"@python software foundation {_LICENSE}"),
    ("php", f"the @php {_LICENSE}"),
    ("ruby", f"the @ruby {_LICENSE}"),
    ("vim", f"the @vim {_LICENSE}"),
    ("postgresql", f"@postgresql {_LICENSE}"),
    ("openssl", f"@openssl {_LICENSE}"),
    ("ncsa", f"@ncsa open source {_LICENSE}"),
    ("sleepycat", f"@sleepycat {_LICENSE}"),
    ("unicode", f"@unicode( inc)? {_LICENSE}"),
    ("w3c", f"@w3c (software|document)( and document)?( notice and)? {_LICENSE}"),
    ("cecill", f"@cecill( [bc])?( free software)? {_LICENSE}"),
    ("mulan", f"@mulan (permissive software {_LICENSE}|psl)"),
    ("blue-oak", f"blue @oak model {_LICENSE}"),
    ("ofl", f"(sil )?open @font {_LICENSE}"),
    ("odbl", f"open @database {_LICENSE}"),
    ("odc-by", f"open data @commons attribution {_LICENSE}"),
    ("pddl", f"public domain @dedication (and )?{_LICENSE}"),
    ("cdla", f"community data {_LICENSE} @agreement"),
    ("ogl", "open government @licence"),
    ("etalab", "licence @ouverte"),
    ("dl-de", "@datenlizenz deutschland"),
    ("sspl", f"@server side {_PUBLIC}"),
    ("busl", "business source @license"),
    (
        "polyform",
        "@polyform (noncommercial|shield|strict|perimeter|small business|free trial)",
    ),
    ("hippocratic", f"@hippocratic {_LICENSE}"),
    ("openrail", "@creativeml open ?rail"),
    ("creative-commons", f"creative @commons {_LICENSE}"),
    ("all-rights-reserved", "all rights @reserved"),
    ("all-rights-reserved", "alle rechte @vorbehalten"),
    ("all-rights-reserved", "tous @droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "todos (los derechos|os direitos) @reservados"),
    ("all-rights-reserved", "tutti i diritti( sono)? @riservati"),
    ("proprietary", "@proprietary (and )?confidential"),
    ("proprietary", "confidential (and )?@proprietary"),
    (
        "proprietary",
        "@unauthorized (copying|reproduction)( [a-z]+){0,8} is( strictly)? prohibited",
    ),
    (
        "proprietary",
        "no part of this (publication|book|work|document) may be @reproduced",
    ),
    ("non-commercial", "for (personal (and )?)?non @commercial (use|purposes) only"),
]

# Bare abbreviations, which may only mention a licence rather than apply it.
_MENTIONS = [
    ("agpl-3", f"@agpl {_version_pattern(3)}"),
    ("agpl-3", "@agplv3"),
    ("lgpl-3", f"@lgpl {_version_pattern(3)}"),
    ("lgpl-3", "@lgplv3"),
    ("lgpl-2.1", f"@lgpl {_version_pattern(2, 1)}"),
    ("lgpl-2.1", "@lgplv2 1"),
    ("gpl-3", f"@gpl {_version_pattern(3)}"),
    ("gpl-3", "@gplv3"),
    ("gpl-2", f"@gpl {_version_pattern(2)}"),
    ("gpl-2", "@gplv2"),
    ("apache-2", "@apache 2 0"),
    ("mpl-2", f"@mpl {_version_pattern(2)}"),
    ("mpl-1.1", f"@mpl {_version_pattern(1, 1)}"),
    ("epl-2", "@epl v?2 0"),
    ("epl-1", "@epl v?1 0"),
    ("ofl", "@ofl v?1 1"),
    ("busl", "@busl 1 1"),
    ("agpl", "@agpl"),
    ("lgpl", "@lgpl"),
    ("gpl", "@gpl"),
    ("gfdl", "@gfdl"),
    ("eupl", "@eupl"),
    ("cddl", "@cddl"),
    ("odbl", "@odbl"),
    ("sspl", "@sspl"),
    ("cc0", "@cc0"),
    ("0bsd", "@0bsd"),
    ("wtfpl", "@wtfpl"),
    ("beerware", "@beerware"),
    ("unlicense", "the @unlicense"),
]

RULES = tuple(
    Rule(label, pattern, confidence)
    for confidence, signatures in (
        (1.0, _SPDX_TAGS),
        (0.95, _URLS),
        (0.95, _LICENSE_TEXTS),
        (0.9, _COMBINATIONS),
        (0.9, _NOTICES),
        (0.7, _NAMES),
        (0.4, _MENTIONS),
    )
    for label, pattern in signatures
)
