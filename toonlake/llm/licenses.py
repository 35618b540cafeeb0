"""License notices in documents: fingerprints pick candidates, and alignment measures them."""

from __future__ import annotations

import json
import pkgutil
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toonlake.llm import text
from toonlake.sources.tables import read_table

# Notices by which documents state their license, and full texts of licenses, by name. Several wordings of
# one notice are numbered.
NOTICES: dict[str, str] = json.loads(pkgutil.get_data(__package__, "license_notices.json"))

# Words of a fingerprint, and how many fingerprints in a row one is chosen from. A run of
# GRAM + WINDOW - 1 words that a document shares with a notice is always found.
GRAM, WINDOW = 3, 2
# Words that a document's notice may have gained or lost at any point: a quarter of a short notice, at most BAND.
BAND = 8
# Words that tell licenses apart. A document's notice has the same ones, whatever else differs.
NAMING = set(
    """affero agpl apache attribution bsd cc cc0 commons creative general gnu gpl isc lesser lgpl library mit mozilla mpl nc
    nd noderivatives noderivs noncommercial sa sharealike zero agplv3 gplv2 gplv3 lgplv2 lgplv3""".split()
)
# Numbers that are versions, by the word before them.
VERSION = re.compile(
    r"\b(?:version|v|licenses?|by|international|clause|" + "|".join(sorted(NAMING)) + r")[\W_]*(\d(?:\.\d)*)(?!\d)|\bv(\d(?:\.\d)*)|\b(\d)-clause"
)
# The rest of a version where a notice without it, or with its first number only, ends.
REST = re.compile(r"\.\d|-\d|[\s,(]*(?:version\s+|v\.?\s?)\d(?:\.\d)*|\s\d\.\d")
# Words before "under the ... license" that belong to such a line.
LEAD = set(
    """this the work software program project file code text document content is are was made dual licensed released
    distributed available published provided""".split()
)
# Bytes of notices, which every task holds.
LARGEST_INDEX = 16 << 20


@dataclass
class NoticeIndex:
    """Words of the notices and, by fingerprint in ascending order, the places where each occurs."""

    names: list[str]
    words: text.Words
    fingerprints: np.ndarray
    notices: np.ndarray
    places: np.ndarray
    naming: list[set[str]]
    lines: list[bool]

    @classmethod
    def of(cls, notices: dict[str, str]) -> NoticeIndex:
        found = text.words(*text.utf8(pa.array(list(notices.values()), pa.string())), text.LETTERS_AND_DIGITS)
        hashes, starts, rows = text.windows(found, GRAM)
        chosen = set()
        for notice in range(len(notices)):
            of_notice = np.flatnonzero(rows == notice)
            for i in range(max(1, len(of_notice) - WINDOW + 1)):
                window = of_notice[i : i + WINDOW]
                if len(window):
                    chosen.add(int(window[np.argmin(hashes[window])]))
        chosen = np.array(sorted(chosen, key=lambda i: hashes[i]), np.int64)
        places = starts[chosen] - found.first[rows[chosen]]
        naming = [_naming(notice) for notice in notices.values()]
        lines = [notice.startswith("under ") for notice in notices.values()]
        names = [re.sub(r" \d+$", "", name) for name in notices]
        return cls(names, found, hashes[chosen], rows[chosen], places, naming, lines)

    def notice(self, number: int) -> np.ndarray:
        return self.words.hashes[self.words.first[number] : self.words.first[number + 1]]


def _band(length: int) -> int:
    return min(BAND, length // 4)


def _naming(text: str) -> set[str]:
    """The words and versions in a text that name a license."""
    text = text.lower()
    versions = {"".join(found).removesuffix(".0") for found in VERSION.findall(text)}
    return NAMING.intersection(re.findall(r"[a-z0-9]+", text)) | versions


def _align(notice: np.ndarray, words: np.ndarray, offset: int) -> tuple[int, int, int]:
    """Most notice words found in order near a diagonal, with the first and last document word used.

    The diagonal pairs word ``i`` of the notice with word ``offset + i`` of the document.
    """
    band = _band(len(notice))
    width = 2 * band + 1
    # By shift from the diagonal: matches so far (more is better), then fewest words spanned.
    best = [(0, 0, -1, -1)] * (width + 1)
    for i, word in enumerate(notice):
        row, left = [(0, 0, -1, -1)] * (width + 1), (0, 0, -1, -1)
        for shift in range(width):
            at = offset + i + shift - band
            value = max(left, best[shift + 1])
            if 0 <= at < len(words) and words[at] == word:
                count, _, start, _ = best[shift]
                start = at if start < 0 else start
                value = max(value, (count + 1, start - at, start, at))
            row[shift] = left = value
        best = row
    count, _, start, end = max(best)
    return count, start, end


def _pieces(places: np.ndarray, diagonals: np.ndarray, offset: int, size: int) -> list[tuple[int, int]]:
    """Parts of a notice that lie on different diagonals of a document: the first word and the diagonal of each.

    Follows the shared fingerprints from the diagonal ``offset`` on. Where words were put in or left out, they go on on
    another diagonal; two of them in a row there begin a new part. A gap is no longer than the notice.
    """
    band = _band(size)
    order = np.lexsort((places, places + diagonals))
    parts, last, last_at, waiting = [(0, offset)], -1, offset, None
    for place, diagonal in zip(places[order].tolist(), diagonals[order].tolist()):
        at = place + diagonal
        if at < offset or place <= last:
            continue
        if at - last_at > size:
            break
        if abs(diagonal - parts[-1][1]) <= band:
            last, last_at, waiting = place, at, None
        elif waiting and diagonal == waiting[1] and place > waiting[0]:
            parts.append(waiting)
            last, last_at, waiting = place, at, None
        else:
            waiting = (place, diagonal)
    return parts


def _align_pieces(notice: np.ndarray, words: np.ndarray, parts: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Like :func:`_align`, for a notice whose parts are apart in the document."""
    total, start, end = 0, -1, -1
    for (first, offset), (stop, _) in zip(parts, [*parts[1:], (len(notice), 0)]):
        after = end + 1
        count, begin, finish = _align(notice[first:stop], words[after:], offset + first - after)
        if count:
            total, start, end = total + count, begin + after if start < 0 else start, finish + after
    return total, start, end


def find_notices(docs: DataFrame, notices: dict[str, str], coverage: float = 0.8) -> DataFrame:
    """License notices in documents: ``doc_id``, ``license``, ``coverage``, ``start``, ``end`` and ``matched``.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``notices`` are texts by name. A notice is
    found where at least the share ``coverage`` of its words stands in the same order, with no
    more words put in at one place than it has itself, and where the words and versions that name a license are the same.
    A line such as "under the MIT License" includes the words "This work is licensed" before it. ``start`` and ``end`` count the document's words, which are runs of
    letters and digits with A-Z lower-cased, and ``matched`` is the text between them. A notice that occurs
    several times has a row for each, under its name without the number of its wording; of notices that overlap,
    only the one with most words found has a row. Null and empty texts have none.

    All runs of three words of a text are looked up among the notices' fingerprints, so the
    documents never move; only places with a hit, or with several for a long notice, are aligned.
    """
    if sum(len(notice) for notice in notices.values()) > LARGEST_INDEX:
        raise ValueError("too many notices for one pass: call this function with parts of them")
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex.of(notices))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "text"):
            yield _scan(batch, index.value, coverage)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, start int, end int, matched string"
    )


def _apart(found: list[tuple]) -> list[tuple]:
    """Of spans that overlap in a document, those with most words of their notice, then with the larger share, then the shorter."""
    kept: list[tuple] = []
    taken: dict[int, list[tuple[int, int]]] = {}
    for one in sorted(found, key=lambda one: (one[0], -one[1], -one[3], one[5] - one[4], one[4], one[2])):
        spans = taken.setdefault(one[0], [])
        at = bisect(spans, (one[4], one[5]))
        if (not at or spans[at - 1][1] <= one[4]) and (at == len(spans) or one[5] <= spans[at][0]):
            spans.insert(at, (one[4], one[5]))
            kept.append(one)
    return kept


def _scan(batch: pa.RecordBatch, index: NoticeIndex, coverage: float) -> pa.RecordBatch:
    data, offsets = text.utf8(batch.column("text"))
    found = text.words(data, offsets, text.LETTERS_AND_DIGITS)
    hashes, starts, rows = text.windows(found, GRAM)
    low, high = (np.searchsorted(index.fingerprints, hashes, side=side) for side in ("left", "right"))
    hits = np.repeat(np.arange(len(hashes)), high - low)
    entries = text.ranges(low, high - low)
    row = rows[hits]
    diagonal = starts[hits] - found.first[row] - index.places[entries]
    lengths = np.diff(index.words.first)
    bands = np.minimum(BAND, lengths // 4)
    # Hits by document, notice and diagonal; a diagonal's band holds a tenth of a long notice's words, or nearly so.
    notices = index.notices[entries]
    keys = np.sort(((row * len(lengths) + notices) << 32) + diagonal + (1 << 31))
    places = np.unique(keys)
    group = places >> 32
    number = group % len(lengths)
    near = np.searchsorted(keys, places + bands[number], side="right") - np.searchsorted(keys, places - bands[number])
    enough = near >= np.maximum(1, lengths[number] // 12 - BAND)
    by_notice = np.argsort(row * len(lengths) + notices, kind="stable")
    of_notice = (row * len(lengths) + notices)[by_notice]
    result = []
    # The last reported span of each document and notice: its diagonal and its last word.
    done: dict[tuple[int, int], tuple[int, int]] = {}
    for place in places[enough].tolist():
        (r, notice), offset = divmod(place >> 32, len(lengths)), (place & 0xFFFFFFFF) - (1 << 31)
        size, (last, last_end) = int(lengths[notice]), done.get((r, notice), (-(1 << 60), -1))
        if offset - last <= bands[notice] and offset + size // 2 <= last_end:
            continue
        first = found.first[r]
        words = found.hashes[first : found.first[r + 1]]
        count, start, end = _align(index.notice(notice), words, offset)
        whole = count / size >= coverage
        if not whole:
            # Its parts may lie further apart than a band is wide.
            shared = by_notice[slice(*np.searchsorted(of_notice, [place >> 32, (place >> 32) + 1]))]
            parts = _pieces(index.places[entries[shared]], diagonal[shared], offset, size)
            if len(parts) > 1:
                count, start, end = _align_pieces(index.notice(notice), words, parts)
        if count / size < coverage or start <= last_end:
            continue

        def between(a: int, b: int) -> str:
            return data[found.starts[first + a] : found.ends[first + b]].tobytes().decode()

        matched = between(start, end)
        stop = found.ends[first + end]
        after = data[stop : min(stop + 20, offsets[r + 1])].tobytes().decode(errors="ignore").lower()
        rest = REST.match(after)
        if _naming(matched + (rest[0] if rest else "")) != index.naming[notice]:
            continue
        if whole:
            done[r, notice] = offset, end
        while index.lines[notice] and start > last_end + 1:
            if between(start - 1, start).lower().partition(" ")[0] not in LEAD:
                break
            start -= 1
        result.append((r, count, index.names[notice], count / size, start, end + 1, between(start, end)))
    result = [(batch.column("doc_id")[r].as_py(), *rest) for r, _, *rest in _apart(result)]
    columns = list(zip(*result)) or [()] * 6
    kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
    names = ["doc_id", "license", "coverage", "start", "end", "matched"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the whole table ``documents``."""
    return find_notices(read_table(spark, folder, "documents"), NOTICES)
