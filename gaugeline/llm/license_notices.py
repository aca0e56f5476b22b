"""Standard license notice templates, keyed by SPDX identifier where one exists."""

LICENSE_NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "Apache-2.0": (
        "under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "BSD-2-Clause": (
        "under the BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "BSD-3-Clause": (
        "under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "GPL": (
        "under the GNU General Public License",
        "under the terms of the GNU General Public License",
    ),
    "GPL-2.0": (
        "under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    "LGPL": (
        "under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    "AGPL-3.0": (
        "under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "CC-BY-4.0": ("under CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": (
        "under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "All-rights-reserved": ("All rights reserved",),
}
