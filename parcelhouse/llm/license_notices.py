"""Training data for the licence classifier."""

# Standard notices and the opening text of public licences, keyed by licence family.
NOTICES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Licensed under the BSD License",
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "Licensed under a Creative Commons Attribution 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "GPL": (
        "Licensed under the GNU General Public License",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": (
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
    "public-domain": (
        "Licensed under CC0 1.0 Universal",
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Variants of "Licensed under", and common notice prefixes and suffixes, used for data augmentation.
GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Published under",
    "Available under",
)
NOTICE_PREFIXES = (
    "",
    "",
    "This work is",
    "This software is",
    "This file is",
    "Copyright (c) 2020 The Authors.",
)
NOTICE_SUFFIXES = (
    "",
    "",
    "version 2",
    "version 3 or later",
    "See the LICENSE file for details.",
    "unless otherwise noted",
)

# Sentences that share vocabulary with notices but belong to no licence family.
HARD_NEGATIVES = (
    "The restaurant is licensed to sell wine.",
    "You need a license to fish in the lake.",
    "The suspect was released under supervision.",
    "The album was released under the name of the band.",
    "She studied computer science at MIT.",
    "The Apache lived in the southwest of the continent.",
    "The park is open to the general public.",
    "All seats are reserved, and all rights have their duties.",
    "Version 2.0 of the software is available free of charge.",
    "Licensed under the terms of a separate agreement.",
    "This work is licensed under a license of its own.",
    "Permission is required to copy any part of the source.",
)
