"""Notices in other wordings are found, and prose about licences is not."""

from __future__ import annotations

from dockcast.llm import licenses
from tests.llm import rows


def test_notices(spark, odd, no_documents):
    texts = {
        1: rows.prose(1, 50) + "\nReleased under the MIT License.\n" + rows.prose(2, 50),
        2: "This document is licensed under the Apache License, Version 2.0. " + rows.prose(3, 30),
        3: "licensed under CC BY-SA 4.0",
        4: "Distributed under the GNU General Public License v3.",
        5: "She lost her driving licence on the way.",
        6: "Released under the Moon License.",
        7: None,
        8: "All rights reserved.\n" + rows.prose(4, 3000) + "\nLicensed under CC BY 4.0.",
    }
    found = licenses.scan(rows.documents(spark, list(texts.values()))).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [
        (1, "MIT"), (2, "Apache-2.0"), (3, "CC-BY-SA-4.0"), (4, "GPL-3.0"), (8, "CC-BY-4.0"), (8, "all rights reserved"),
    ]
    for r in found:
        assert texts[r["doc_id"]].encode()[r["start_byte"] :][: r["n_bytes"]].decode() == r["wording"]
    assert licenses.scan(odd).count() == licenses.scan(no_documents).count() == 0


def test_full_texts_headers_and_tags():
    texts = {
        b"Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\")": ["MIT"],
        b"# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or": ["GPL-3.0"],
        b"Licensed under the Apache License,\n   Version 2.0 (the \"License\");": ["Apache-2.0"],
        b"// SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        b"Licensed under CC BY 4.0, code released under the MIT License.": ["CC-BY-4.0", "MIT"],
        b"Her licence was granted by the Apache tribe. " * 50: [],
    }
    for text, names in texts.items():
        found = licenses.notices(text)
        assert [x["license"] for x in found] == names
        assert all(text[x["start_byte"] :][: x["n_bytes"]].decode() == x["wording"] for x in found)


def test_every_wording_is_found_in_any_place():
    for name, notice in licenses.WORDINGS:
        text = f"{rows.prose(5, 400)}\n{notice.upper()}\n{rows.prose(6, 400)}"
        assert [x["license"] for x in licenses.notices(text.encode())] == [name]


def test_very_many_notices_in_one_text():
    assert len(licenses.notices(b"All rights reserved. " * 50_000)) == 50_000
