"""License names, sentence patterns, and the rules that match sentence sequences to licenses.

Phrases are written as normalized text (see ``license_sentences.normalized``): lowercase, with punctuation
replaced by spaces and ``licence`` spelled ``license``. ``(one|other)`` lists alternatives, which may be empty.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseName(NamedTuple):
    """A license that notices refer to by ``phrase``, optionally with one of its ``versions``."""

    stem: str
    family: str
    phrase: str
    versions: str = ""

    def identifier(self, version: str | None, or_later: bool = False) -> str:
        """Return the SPDX identifier, or just the stem if no version is given."""
        if version is None:
            return self.stem
        is_gnu = self.stem.endswith(("GPL", "GFDL"))
        return (
            f"{self.stem}-{version}" + ("-or-later" if or_later else "-only") * is_gnu
        )


class LicenseRule(NamedTuple):
    """A license and the sequence of sentence identifiers that matches it.

    A trailing ``?`` makes an identifier optional, and ``...`` matches any sentences except another license's title.
    """

    license: str
    family: str
    sentences: str


_CREATIVE_COMMONS = (
    "(creative commons|cc|creativecommons org licenses) (attribution|by)"
)
_CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
_NON_COMMERCIAL = "(nc|noncommercial|non commercial)"
_SHARE_ALIKE = "(sa|sharealike|share alike)"
_NO_DERIVATIVES = (
    "(nd|noderivs|no derivs|noderivatives|no derivatives|no derivative works)"
)

LICENSE_NAMES = (
    LicenseName("public-domain", "public_domain", "public domain"),
    LicenseName(
        "CC0-1.0",
        "public_domain",
        "(cc0|cc zero|creative commons zero|creative commons cc0)(| 1 0)",
    ),
    LicenseName("Unlicense", "public_domain", "unlicense"),
    LicenseName("MIT", "permissive", "(mit|expat)"),
    LicenseName("MIT-0", "permissive", "mit (0|no attribution)"),
    LicenseName("ISC", "permissive", "isc"),
    LicenseName("Zlib", "permissive", "zlib"),
    LicenseName("BSD", "permissive", "bsd"),
    LicenseName("0BSD", "permissive", "(0bsd|zero clause bsd|bsd zero clause)"),
    LicenseName(
        "BSD-2-Clause",
        "permissive",
        "(bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)",
    ),
    LicenseName(
        "BSD-3-Clause",
        "permissive",
        "(bsd 3 clause|(3 clause|three clause|new|modified|revised) bsd)",
    ),
    LicenseName(
        "BSD-4-Clause", "permissive", "(bsd 4 clause|4 clause bsd|original bsd)"
    ),
    LicenseName("Apache", "permissive", "apache(| software)", "2.0"),
    LicenseName("BSL", "permissive", "(bsl|boost software)", "1.0"),
    LicenseName("PSF", "permissive", "(psf|python software foundation)", "2.0"),
    LicenseName("Artistic", "weak_copyleft", "artistic", "1.0 2.0"),
    LicenseName("MPL", "weak_copyleft", "(mpl|mozilla public)", "1.0 1.1 2.0"),
    LicenseName("EPL", "weak_copyleft", "(epl|eclipse public)", "1.0 2.0"),
    LicenseName(
        "CDDL", "weak_copyleft", "(cddl|common development and distribution)", "1.0 1.1"
    ),
    LicenseName(
        "LGPL",
        "weak_copyleft",
        "(|gnu )(lgpl|(lesser|library) (gpl|general public))",
        "2.0 2.1 3.0",
    ),
    LicenseName("GPL", "copyleft", "(|gnu )(gpl|general public)", "1.0 2.0 3.0"),
    LicenseName(
        "AGPL", "copyleft", "(|gnu )(agpl|affero (gpl|general public))", "1.0 3.0"
    ),
    LicenseName("GFDL", "copyleft", "(|gnu )(gfdl|free documentation)", "1.1 1.2 1.3"),
    LicenseName("EUPL", "copyleft", "(eupl|european union public)", "1.1 1.2"),
    LicenseName("ODbL", "copyleft", "(odbl|open database)", "1.0"),
    LicenseName("CC-BY", "permissive", _CREATIVE_COMMONS, _CREATIVE_COMMONS_VERSIONS),
    LicenseName(
        "CC-BY-SA",
        "copyleft",
        f"{_CREATIVE_COMMONS} {_SHARE_ALIKE}",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseName(
        "CC-BY-ND",
        "restricted",
        f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseName(
        "CC-BY-NC",
        "restricted",
        f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseName(
        "CC-BY-NC-SA",
        "restricted",
        f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseName(
        "CC-BY-NC-ND",
        "restricted",
        f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseName("BUSL", "restricted", "(busl|business source)", "1.1"),
    LicenseName("SSPL", "restricted", "(sspl|server side public)", "1.0"),
)

# Maps every supported license identifier to its family.
FAMILY_BY_LICENSE = {
    name.identifier(version, or_later): name.family
    for name in LICENSE_NAMES
    for version in (None, *name.versions.split())
    for or_later in (False, True)
}

# The distinctive phrase of each known sentence, keyed by sentence identifier.
SENTENCE_PATTERNS = {
    "Copyright": "copyright",
    "AllRightsReserved": "all rights reserved",
    "Confidential": "(proprietary and confidential|confidential and proprietary)",
    "PublicDomain": "(released|placed|put|dedicated|is|are)(| it| this work) (in|into|to) the public domain",
    "Unencumbered": "this is free and unencumbered software",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice(| including the next paragraph) shall be",
    "MitAsIs": "the software is provided as is without warranty of any kind",
    "IscPermission": "use copy modify and(| or) distribute this software for any purpose with or without fee",
    "ZlibPermission": "for any purpose including commercial applications and to alter it and redistribute it freely",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "BsdPermission": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the(| above) copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the(| above) copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "BsdAsIs": "as is and any express or implied warranties",
    "TextEnd": """(end of terms and conditions|that s all there is to it|limitations under the license
        |instead of this license|to choose that version for the library
        |how to apply and follow the gnu agpl|to permit their use in free software
        |with secondary licenses as defined by|source code for your modifications|this cc0 or use of the work
        |bound by the terms and conditions of this license agreement)""",
}

# Rules are applied in order and consume the sentences they match, so full license texts precede the notices
# they quote, and longer notices precede their subsets. ``Title:`` marks a sentence that is just a license
# name, and ``Under:`` marks a license grant.
RULES = (
    *(
        LicenseRule(name, family, f"Title:{name} ... TextEnd")
        for name, family in FAMILY_BY_LICENSE.items()
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdPermission BsdSource BsdBinary BsdAdvertising BsdEndorsement BsdAsIs?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BsdPermission BsdSource BsdBinary BsdEndorsement BsdAsIs?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdAsIs?"
    ),
    LicenseRule("MIT", "permissive", "MitPermission MitNotice MitAsIs?"),
    LicenseRule("MIT-0", "permissive", "MitPermission MitAsIs"),
    LicenseRule("ISC", "permissive", "IscPermission"),
    LicenseRule("Zlib", "permissive", "ZlibPermission ZlibOrigin"),
    LicenseRule("Unlicense", "public_domain", "Unencumbered PublicDomain"),
    LicenseRule("public-domain", "public_domain", "PublicDomain"),
    *(
        LicenseRule(name, family, f"{kind}:{name}")
        for kind in ("Under", "Title")
        for name, family in FAMILY_BY_LICENSE.items()
    ),
    LicenseRule("confidential", "proprietary", "Confidential"),
    LicenseRule("all-rights-reserved", "proprietary", "AllRightsReserved"),
)
