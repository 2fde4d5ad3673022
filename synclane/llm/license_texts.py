"""Wording of common licence notices, by label.

Words in braces tell a licence from its siblings: a notice must hold each such
group whole.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

APACHE_2 = """Licensed under the Apache License, {Version 2}.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

APACHE_1 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. The end-user documentation included with the redistribution, if any, must include the following
acknowledgment: "This product includes software developed by the {Apache Software Foundation}"."""

GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s Public
License} as published by the Free Software Foundation, either {version %s} of the License, or (at your option) any later
version."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_3 = BSD_2 + """ Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or
promote products} derived from this software without specific prior written permission."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

# (label, name, versions) of the GNU licences.
GNU_LICENSES = [("gpl", "General", ["2", "3"]), ("lgpl", "Lesser General", ["2.1", "3"]),
                ("lgpl", "Library General", ["2"]), ("agpl", "Affero General", ["3"])]
# (label, name) of the Creative Commons licences.
CREATIVE_COMMONS = [
    ("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
]

# (label, text): long notices, and the single lines by which texts name a licence, with or without its version.
TEMPLATES = [
    ("mit", MIT), ("apache-2", APACHE_2), ("gpl-3", GNU % ("General", "3")), ("bsd-3", BSD_3), ("isc", ISC),
    ("bsd-2", BSD_2), ("apache-1.1", APACHE_1),
    ("mit", "Released under the {MIT} License"),
    ("apache", "{Licensed under} the {Apache License}"),
    ("apache-2", "Licensed under the Apache License, {Version 2}.0"),
    ("apache-1.1", "Licensed under the Apache License, {Version 1.1}"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, {v. 2}.0"),
    ("mpl-1.1", "subject to the terms of the Mozilla Public License, {v. 1.1}"),
    *[(f"{label}-{version}", GNU % (name, version)) for label, name, versions in GNU_LICENSES for version in versions
      if (label, version) != ("gpl", "3")],
    *[(label, f"{{licensed under}} the {{GNU {name} Public License}}") for label, name, _ in GNU_LICENSES],
    *[(f"{label}-{version}", f"licensed under the {{GNU {name} Public License}}, {mark}")
      for label, name, versions in GNU_LICENSES for version in versions
      for mark in (f"{{version {version}}}", f"{{v{version}}}")],
    *[(label, f"licensed under a Creative Commons {{{name}}} 4.0 International License") for label, name in CREATIVE_COMMONS],
    *[(label, f"Licensed under {{{label}}} 4.0") for label, _ in CREATIVE_COMMONS],
]

# (label, phrase): each place where a phrase's words stand together counts as a notice.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
