"""Wording of common licences and licence notices, by identifier."""

#: Published texts and customary notice lines. Names, years and holders are left out. Words in
#: braces tell a licence or its version from others with nearly the same wording.
TEMPLATES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. Redistributions
        in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "BSD-3-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. Redistributions
        in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the
        distribution. Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    "Apache-2.0": """
        Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "GPL-3.0-or-later": """
        This program is free software: you can redistribute it and/or modify it under the terms of the
        {GNU General Public License} as published by the Free Software Foundation, either {version 3
        of} the License, or (at your option) {any later version}.""",
    "GPL-2.0-or-later": """
        This program is free software: you can redistribute it and/or modify it under the terms of the
        {GNU General Public License} as published by the Free Software Foundation, either {version 2
        of} the License, or (at your option) {any later version}.""",
    "LGPL-3.0-or-later": """
        This library is free software: you can redistribute it and/or modify it under the terms of the
        {GNU Lesser General Public License} as published by the Free Software Foundation, either {version 3
        of} the License, or (at your option) {any later version}.""",
    "LGPL-2.1-or-later": """
        This library is free software: you can redistribute it and/or modify it under the terms of the
        {GNU Lesser General Public License} as published by the Free Software Foundation, either {version 2.1
        of} the License, or (at your option) {any later version}.""",
    "AGPL-3.0-or-later": """
        This program is free software: you can redistribute it and/or modify it under the terms of the
        {GNU Affero General Public License} as published by the Free Software Foundation, either {version 3
        of} the License, or (at your option) {any later version}.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy
        of the MPL was not distributed with this file, You can obtain one at""",
    "Apache-2.0 notice": "Licensed under the {Apache License, Version 2.0}",
    "GPL-3.0 notice": "licensed under the {GNU General Public License, version 3}",
    "GPL-2.0 notice": "licensed under the {GNU General Public License, version 2}",
    "LGPL-3.0 notice": "licensed under the {GNU Lesser General Public License, version 3}",
    "LGPL-2.1 notice": "licensed under the {GNU Lesser General Public License, version 2.1}",
    "AGPL-3.0 notice": "licensed under the {GNU Affero General Public License, version 3}",
    "MPL-2.0 notice": "licensed under the {Mozilla Public License, version 2.0}",
    "MIT notice": "Released under the {MIT License}",
    "BSD notice": "Released under the {BSD License}",
    "BSD-2-Clause notice": "Released under the {BSD 2-Clause License}",
    "BSD-3-Clause notice": "Released under the {BSD 3-Clause License}",
    "CC-BY-NC-4.0 notice": "Licensed under {CC BY-NC 4.0}",
    "CC-BY-NC-SA-4.0 notice": "Licensed under {CC BY-NC-SA 4.0}",
    "CC-BY-NC-ND-4.0 notice": "Licensed under {CC BY-NC-ND 4.0}",
    "CC-BY-SA-4.0 notice": "Licensed under {CC BY-SA 4.0}",
    "CC-BY-ND-4.0 notice": "Licensed under {CC BY-ND 4.0}",
    "CC-BY-4.0 notice": "Licensed under {CC BY 4.0}",
    "All rights reserved": "All rights reserved",
}
