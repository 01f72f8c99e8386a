"""Default phrases and templates for license detection."""

# Phrases that explicitly name a license, mapped to license labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Excerpts from the standard notices of common licenses, mapped to license labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "GNU General Public License, version 2": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl-family",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "All rights reserved": "all-rights-reserved",
}
