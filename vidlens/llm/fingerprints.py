"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of passages.

A text is cut into passages (sentences, or parts of very long ones; together they are the whole
text). Each passage's digest is added to three cells of a small table. Subtracting the tables of
two versions cancels what they share, and peeling cells that hold a single digest recovers the
passages that only one version has. If that gets stuck, the difference was too large for the
table, and a table twice the size is tried.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.llm.common import map_batches

PASSAGES = re.compile(r"[^\n.!?]{1,200}[\n.!?]*|[\n.!?]+").findall
CELLS = 8  # in each of the three parts of the table that serves as fingerprint
LOW = (1 << 64) - 1


def digests(text: str) -> list[int]:
    """64-bit digests of the passages; the n-th repeat of a passage has a digest of its own."""
    found = [xxhash.xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) for p in PASSAGES(text)]
    distinct = set(found)
    if len(distinct) < len(found):
        for digest, times in Counter(found).items():
            distinct.update((digest + n * 0x9E3779B97F4A7C15) & LOW for n in range(1, times))
    return list(distinct)


def checked(digest: int) -> int:
    """The digest with a 32-bit check above it, by which a cell with one digest is known."""
    return digest | ((digest * 0xD6E8FEB86659FD93 & LOW) >> 32) << 64


def places(digest: int, cells: int) -> tuple[int, int, int]:
    return (digest % cells, cells + (digest >> 21) % cells, 2 * cells + (digest >> 42) % cells)


def table(items: list[int], cells: int) -> tuple[list[int], list[int]]:
    """Counts and XORed digests of ``3 * cells`` cells."""
    counts, sums = [0] * (3 * cells), [0] * (3 * cells)
    for digest in items:
        whole = checked(digest)
        for at in places(digest, cells):
            counts[at] += 1
            sums[at] ^= whole
    return counts, sums


def peel(a: tuple, b: tuple, cells: int) -> tuple[list[int], list[int]] | None:
    """Digests only in ``a`` and only in ``b``, or None if the tables are too small for them."""
    counts = [x - y for x, y in zip(a[0], b[0])]
    sums = [x ^ y for x, y in zip(a[1], b[1])]
    only: dict[int, list[int]] = {1: [], -1: []}
    todo = list(range(3 * cells))
    while todo:
        at = todo.pop()
        sign, whole = counts[at], sums[at]
        if sign not in only or checked(whole & LOW) != whole:
            continue
        digest = whole & LOW
        only[sign].append(digest)
        for place in places(digest, cells):
            counts[place] -= sign
            sums[place] ^= whole
            todo.append(place)
    return None if any(counts) or any(sums) else (only[1], only[-1])


def difference(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """What each side has alone, from the smallest tables that can tell."""
    cells = CELLS
    while 2 * cells < abs(len(a) - len(b)):
        cells *= 2
    while (found := peel(table(a, cells), table(b, cells), cells)) is None:
        cells *= 2
    return found


def encoded(items: list[int]) -> str:
    """The fingerprint as text: the smallest table's cells, 13 bytes each."""
    counts, sums = table(items, CELLS)
    return b64encode(b"".join((n & 255).to_bytes(1, "little") + s.to_bytes(12, "little")
                              for n, s in zip(counts, sums))).decode()


def likeness(a: list[int], b: list[int]) -> float:
    """Shared passages over all passages of both; 1.0 for two empty texts."""
    removed, added = difference(a, b)
    both = len(a) - len(removed)
    every = both + len(removed) + len(added)
    return both / every if every else 1.0


def compare_versions(docs: DataFrame, text: str, others: dict[str, str], keep: list[str]) -> DataFrame:
    """Fingerprint ``text`` and compare it with other versions in the same row.

    ``others`` maps a name to the column with that version. The result has the ``keep`` columns,
    ``fingerprint``, and for each name ``<name>_fingerprint`` and ``near_<name>`` (0 to 1). Null
    texts count as empty. Equal texts have equal fingerprints. Rows are independent, so repeated
    ones give repeated results.
    """
    columns = [text, *others.values()]
    rows = docs.select(*keep, *(F.coalesce(c, F.lit("")).alias(f"version_{i}") for i, c in enumerate(columns)))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema]
    added = [part for name in others for part in (f"{name}_fingerprint string", f"near_{name} double")]

    def make():
        def work(batch: pd.DataFrame) -> pd.DataFrame:
            out = batch[keep].copy()
            own = [digests(t) for t in batch["version_0"]]
            out["fingerprint"] = [encoded(x) for x in own]
            for i, name in enumerate(others, 1):
                other = [digests(t) for t in batch[f"version_{i}"]]
                out[f"{name}_fingerprint"] = [encoded(x) for x in other]
                out[f"near_{name}"] = [likeness(a, b) for a, b in zip(own, other)]
            return out
        return work

    return map_batches(rows, make, ", ".join([*kept, "fingerprint string", *added]))
