"""Phrases and templates for license detection, as (label, text) pairs."""

# Phrases that match wherever their words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Standard source file header that names a GNU license and its version.
_GNU_HEADER = "GNU {} Public License as published by the Free Software Foundation either version {}"

# Standard notices and opening sentences of common public licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("agpl", _GNU_HEADER.format("Affero General", 3)),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Creative Commons Attribution 3.0 Unported"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-2.0", _GNU_HEADER.format("General", 2)),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("gpl-3.0", _GNU_HEADER.format("General", 3)),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", _GNU_HEADER.format("Lesser General", 2.1)),
    ("lgpl", _GNU_HEADER.format("Lesser General", 3)),
    ("mit", "under the MIT License"),
    ("mit", "under the terms of the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
