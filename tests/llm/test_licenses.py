"""Licence notices in wordings that the classifier was not trained on."""

import pytest

from terrapipe.llm.licenses import find_licenses

GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"

# Text, and the family that is confirmed in it, if any.
NOTICES = [
    (GNU.format("General Public License"), "gpl"),
    (GNU.format("Lesser General Public License"), "lgpl"),
    (GNU.format("Affero General Public License"), "agpl"),
    ("# " + BSD.replace(" use ", " use\n# ").replace(" with ", "\n# with ").replace(" are ", "\n# are ").replace(" following ", "\n# following "), "bsd"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd"),
    ("// SPDX-License-Identifier: MPL-2.0", "mpl"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl"),
    ("/* SPDX-License-Identifier: AGPL-3.0-only */", "agpl"),
    ("CC0 1.0 Universal", "cc0"),
    ("(c) 2021 Jane Doe, CC BY-SA 4.0", "cc-by-sa"),
    ("The code in this repository is provided under Apache 2.0", "apache-2.0"),
    ("This library may be used under the terms of the MIT License.", "mit"),
    ("RELEASED UNDER THE MIT LICENSE", "mit"),
    ("Our fonts are available under the ISC License.", "isc"),
    ("The plug-in is subject to the Eclipse Public License 2.0.", "epl"),
    ("All photos: CC BY-NC-ND 4.0", "cc-by-nc-nd"),
    ("Lizenziert unter der MIT-Lizenz.", "mit"),
    ("Der Quelltext steht unter der Apache-2.0-Lizenz.", "apache-2.0"),
    ("Dieses Programm wird unter der GPLv3 veröffentlicht.", "gpl"),
    ("Ce programme est distribué sous la licence MIT.", "mit"),
    ("Texte disponible sous licence CC BY-SA 4.0", "cc-by-sa"),
    ("Este programa se distribuye bajo la licencia GPLv3.", "gpl"),
    ("El texto está disponible bajo la licencia Creative Commons Attribution 4.0 International License", "cc-by"),
]
OTHERS = [
    "Not licensed under the MIT License.",
    "The driver lost his licence last week.",
    "MIT DER BAHN NACH BERLIN! MIT DEM RAD ZURÜCK!",
    "Mit der Lizenz zum Töten kam er nach Berlin.",
    "Open source software is software whose source code the public may study, and the program, its files and its version history are available in general.",
    "She wrote her thesis at MIT in 1998.",
    "The permission of the court is needed for any redistribution of the land.",
    "Copyright 2020 Example Inc. All rights reserved.",
    "Nicht lizenziert unter Apache-2.0.",
    "Las condiciones de uso se publican en el sitio.",
]


@pytest.fixture(scope="module")
def found(spark):
    texts = [t for t, _ in NOTICES] + OTHERS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r for r in find_licenses(docs).collect() if r.confirmed]


def test_notices_are_found_whole(found):
    assert {r.doc_id: r.family for r in found if r.doc_id < len(NOTICES)} == {i: f for i, (_, f) in enumerate(NOTICES)}
    assert len({r.doc_id for r in found}) == len(found)


def test_other_texts_are_left_alone(found):
    assert [(OTHERS[r.doc_id - len(NOTICES)], r.family) for r in found if r.doc_id >= len(NOTICES)] == []


def test_long_empty_and_repeated_texts(spark):
    notice = "Released under the MIT License."
    rows = [(1, None, 7), (2, "", 7), (3, "plain words\n" * 50_000 + notice, 7), (4, notice, 7), (4, notice, 7), (None, notice, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family int")
    got = find_licenses(docs).collect()
    assert sorted(((r.doc_id, r.text, r.family) for r in got), key=str) == [(i, notice, "mit") for i in (3, 4, 4, None)]
    assert find_licenses(docs.where("false")).count() == 0
