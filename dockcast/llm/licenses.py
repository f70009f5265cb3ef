"""Licence notices found by conditional compression and confirmed word by word."""

from __future__ import annotations

import re
from functools import cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import documents, map_texts

GNU = "the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
#: Usual wordings by SPDX identifier (or plain name): short notices, standard headers, and
#: the sentence that tells a licence's full text from others.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "nor the names of its contributors may be used to endorse or promote products derived from this software",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, version 2.0."],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2.", GNU.format("", 2)],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3.", GNU.format("", 3)],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", GNU.format("Lesser ", 3)],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", GNU.format("Affero ", 3)],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "all rights reserved": ["All rights reserved."],
}
WORDINGS = [(k, w) for k, all_of_it in NOTICES.items() for w in [*all_of_it, f"SPDX-License-Identifier: {k}"]]
#: Words that say the same in a notice, or nothing.
LIKE = {b"licence": b"license", b"licenced": b"licensed", b"released": b"licensed", b"distributed": b"licensed", b"v2": b"2", b"v3": b"3"}
FILLER = set(b"a an the this work file document text is it under terms of version v with and by 0".split())
#: Every wording holds one of these.
CUE = re.compile(rb"licen[sc]e|rights reserved|public domain|creative commons|hereby granted|binary forms|endorse or promote", re.I)
REACH = 2 * max(len(w) for _, w in WORDINGS)  # bytes around a cue; wrapped and indented lines take more than the wording


def blocks(text: bytes) -> list[tuple[int, bytes]]:
    """(first byte, block) of the stretches around licence cues; those that meet are one block."""
    out = []
    for cue in CUE.finditer(text):
        start, end = max(cue.start() - REACH, 0), min(cue.end() + REACH, len(text))
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(start, text[start:end]) for start, end in out]


def wording(text: bytes) -> list[tuple[bytes, int, int]]:
    """A notice's telling words in order, each with its first byte and end."""
    words = [(LIKE.get(m[0].lower(), m[0].lower()), m.start(), m.end()) for m in re.finditer(rb"[A-Za-z]+\d?|\d+", text)]
    return [w for w in words if w[0] not in FILLER]


@cache
def _templates() -> list[tuple[str, zstandard.ZstdCompressor, bytes]]:
    """(licence, compressor with the wording as dictionary, telling words between spaces)."""
    out = []
    for name, notice in WORDINGS:
        content = zstandard.ZstdCompressionDict(b" " * 8 + notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        out.append((name, zstandard.ZstdCompressor(level=3, dict_data=content), b" " + b" ".join(w for w, _, _ in wording(notice.encode())) + b" "))
    return out


def notices(text: bytes) -> list[dict]:
    """The licence notices of a whole text.

    Wordings are ranked by how much smaller a block gets with each as dictionary. All are
    then compared with the block, best first: a notice has all telling words of a wording
    in order and none in between. Where notices overlap, the better ranked one counts.
    """
    out = []
    for start, block in blocks(text):
        lower, words, taken = block.lower(), wording(block), bytearray(len(block))
        joined = b" " + b" ".join(w for w, _, _ in words) + b" "
        number = {at: k for k, at in enumerate(accumulate((len(w) + 1 for w, _, _ in words), initial=0))}
        alone = len(zstandard.ZstdCompressor(level=3).compress(lower))
        ranked = sorted(((1 - len(c.compress(lower)) / alone, name, telling) for name, c, telling in _templates()), key=lambda x: (-x[0], x[1:]))
        for saved, name, telling in ranked:
            at = joined.find(telling)
            while at >= 0:
                first = number[at]
                begin, end = words[first][1], words[first + telling.count(b" ") - 2][2]
                if taken.find(1, begin, end) < 0:
                    taken[begin:end] = b"\1" * (end - begin)
                    found = block[begin:end].decode()
                    out.append({"license": name, "start_byte": start + begin, "n_bytes": end - begin, "saved": saved, "wording": found})
                at = joined.find(telling, at + 1)
    return sorted(out, key=lambda x: x["start_byte"])


def scan(docs: DataFrame) -> DataFrame:
    """One row per licence notice: doc_id, license, start_byte, n_bytes, saved and wording.

    Null and empty texts have none; repeated rows are scanned each.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("start_byte", pa.int64()), ("n_bytes", pa.int64()), ("saved", pa.float64()), ("wording", pa.string())]))
    sql = "found array<struct<license:string,start_byte:bigint,n_bytes:bigint,saved:double,wording:string>>"
    found = map_texts(docs, ["doc_id"], sql, lambda texts: [pa.array([notices(t) for t in texts], kind)])
    return found.select("doc_id", F.inline("found"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents."""
    return scan(documents(spark, root))
