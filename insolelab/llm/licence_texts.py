"""Sentences of common open licences, and the rules that name a licence by the sentences found.

A sentence ends at its mark before white space, so notices of several sentences are listed in parts.
"""

from __future__ import annotations

#: GNU licences with their names and versions, and the dates in the headings of their texts.
GNU = {
    "gpl": ("General", {"2": "June 1991", "3": "29 June 2007"}),
    "lgpl": ("Lesser General", {"2.1": "February 1999", "3": "29 June 2007"}),
    "agpl": ("Affero General", {"3": "19 November 2007"}),
}

#: Creative Commons licences with their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: Licences that one sentence or heading names or grants.
SINGLE = {
    "ISC": [
        "ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "Zlib": [
        "zlib License", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "WTFPL": [
        "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is "
        "allowed as long as the name is changed."],
    "BSL-1.0": [
        "Boost Software License - Version 1.0 - August 17th, 2003", "Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": [
        "CC0 1.0 Universal", "Licensed under CC0 1.0.", "Released under CC0 1.0.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide."],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0", "Licensed under the Mozilla Public License, Version 2.0.",
        *[f"If a copy of the MPL was not distributed with this file, You can obtain one at {site}/MPL/2.0/."
          for site in ("http://mozilla.org", "https://mozilla.org", "http://www.mozilla.org", "https://www.mozilla.org")]],
    **{f"EPL-{version}": [
        f"Eclipse Public License - v {version}", f"Licensed under the Eclipse Public License, Version {version}."]
       for version in ("1.0", "2.0")},
}

#: Sentences by identifier.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "The MIT License (MIT)", "MIT License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software."],
    "bsd-name": ["Licensed under the BSD License."],
    "bsd-2-name": ["BSD 2-Clause License", "Licensed under the BSD 2-Clause License."],
    "bsd-3-name": ["BSD 3-Clause License", "Licensed under the BSD 3-Clause License."],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": [
        f"Neither the name of the {owner} nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission."
        for owner in ("copyright holder", "copyright holders", "University", "project", "organization")],
    "apache-name": [
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "Apache License Version 2.0, January 2004",
        *[f"Apache License Version 2.0, January 2004 {scheme}://www.apache.org/licenses/" for scheme in ("http", "https")]],
    "apache-limit": ["you may not use this file except in compliance with the License."],
    "gnu-program": [f"This {work} is free software;" for work in ("program", "library", "file")],
    "reserved": ["All rights reserved."],
} | {
    f"{gnu}-terms": [
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free "
        "Software Foundation;"]
    for gnu, (name, _) in GNU.items()
} | {
    f"gnu-later-{version}": [f"either version {version} of the License, or (at your option) any later version."]
    for version in ("2", "2.1", "3")
} | {
    f"{gnu}-{part}{version}": sentences
    for gnu, (name, versions) in GNU.items() for version, date in versions.items() for part, sentences in {
        "": [f"{begin} the GNU {name} Public License, version {version}."
             for begin in ("This work is licensed under", "Licensed under", "Released under")],
        "text-": [f"GNU {name} Public License Version {version}, {date}"],
        "only-": [f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License version {version} as "
                  "published by the Free Software Foundation."],
        "terms-": [f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free "
                   f"Software Foundation, either version {version} of the License, or (at your option) any later version."],
    }.items()
} | {
    f"cc-{kind}-{version}": [
        *[f"{begin} CC {kind} {version}." for begin in ("Licensed under", "Released under")],
        *[f"This work is licensed under {article} Creative Commons {name} {version} {scope} License." for article in ("a", "the")],
        f"Creative Commons {name} {version} {scope} Public License"]
    for kind, name in CREATIVE_COMMONS.items() for version, scope in CREATIVE_COMMONS_VERSIONS.items()
} | {name.lower(): sentences for name, sentences in SINGLE.items()}


def _gnu_rules(gnu: str, version: str) -> list[tuple[str, list[str]]]:
    """A GNU licence's text ends with the notice to put on programs, which does not count once more."""
    name = f"{gnu.upper()}-{version if '.' in version else version + '.0'}"
    notices = [["gnu-program", f"{gnu}-terms", f"gnu-later-{version}"], ["gnu-program", f"{gnu}-terms-{version}"]]
    return [
        *[(name, [f"{gnu}-text-{version}", *notice]) for notice in notices], (name, [f"{gnu}-text-{version}"]),
        *[(f"{name}-or-later", notice) for notice in notices],
        (name, ["gnu-program", f"{gnu}-only-{version}"]), (name, [f"{gnu}-{version}"])]


_BSD_TERMS = ["bsd-grant", "bsd-source", "bsd-binary"]

#: Licences with the sentences that show them, in order; longer sequences come first. BSD terms without a
#: heading are "BSD" unless the third clause is known, as owners put their own names there.
RULES = [
    ("MIT", ["mit-name", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache-name", "apache-limit"]),
    ("Apache-2.0", ["apache-name"]),
    *[(licence, [*heading, *reserved, *terms])
      for licence, heading, terms in (
          ("BSD-3-Clause", ["bsd-3-name"], [*_BSD_TERMS, "bsd-names"]), ("BSD-3-Clause", [], [*_BSD_TERMS, "bsd-names"]),
          ("BSD-3-Clause", ["bsd-3-name"], _BSD_TERMS), ("BSD-2-Clause", ["bsd-2-name"], _BSD_TERMS),
          ("BSD", ["bsd-name"], _BSD_TERMS), ("BSD", [], _BSD_TERMS), ("BSD", [], ["bsd-grant"]))
      for reserved in (["reserved"], [])],
    ("BSD-3-Clause", ["bsd-3-name"]), ("BSD-2-Clause", ["bsd-2-name"]), ("BSD", ["bsd-name"]),
    *[rule for gnu, (_, versions) in GNU.items() for version in versions for rule in _gnu_rules(gnu, version)],
    *[(name.upper(), [name]) for name in SENTENCES if name.startswith("cc-")],
    *[(name, [name.lower()]) for name in SINGLE],
    ("All rights reserved", ["reserved"]),
]
