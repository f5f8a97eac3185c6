"""Default templates for license scanning, as (label, text) pairs."""

# The names of the four most common licenses.
BASE_PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# Other license names and rights statements.
OTHER_PHRASES = (
    ("agpl", "GNU Affero General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    ("bsd", "BSD License"),
    ("isc", "ISC License"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
)

# The standard notices that the licenses ask authors to include in their work.
NOTICES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    (
        "agpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU Affero General Public License as published by the Free Software Foundation""",
    ),
    (
        "lgpl",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
