"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two of its units (runs of A-Z letters, or single other characters) into prefix,
middle and suffix, which are written behind marks with the middle last. Either the prefix comes
first ("psm") or the suffix ("spm"). Some texts stay as they are ("plain"): a fixed share, empty
texts, and texts that contain a mark, since those could not be rebuilt.

Where a text is cut depends on its key alone, so a lost task repeats the same result. Null texts
count as empty, null keys as an empty key. Equal keys draw alike; rows are independent of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.llm.utf8 import portions, text_bytes, wide

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"
_TYPE = pa.struct(
    {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
)


def _letters(data: np.ndarray) -> np.ndarray:
    return ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First byte of every unit: all bytes but those inside a character or a run of letters of the same text."""
    letter = _letters(data)
    inner = (data & 0xC0) == 0x80
    inner[1:] |= letter[1:] & letter[:-1]
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    return np.flatnonzero(~inner)


def _rearranged(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, spm_percent: int) -> pa.Array:
    """The result for one portion of texts; draws: four random numbers per text."""
    data, bounds = text_bytes(texts)
    starts, whole = np.append(unit_starts(data, bounds), len(data)), data.tobytes()
    first = np.searchsorted(starts[:-1], bounds)
    units = np.diff(first)
    cuts = np.sort([draws[0] % (units + 1), draws[1] % (units + 1)], axis=0)
    at = starts[first[:-1] + cuts]  # the start of the next text is the end of this one
    prefix, middle = np.diff(wide(data).to_chars(np.stack([bounds[:-1], *at])), axis=0)
    forms, outputs = [], []
    rows = zip(bounds[:-1].tolist(), *at.tolist(), bounds[1:].tolist(), (draws[2] % 100).tolist(), (draws[3] % 100).tolist())
    for begin, one, two, end, keep, order in rows:
        text = whole[begin:end]
        if not text or keep >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            forms.append("plain")
            outputs.append(text)
            continue
        forms.append("spm" if order < spm_percent else "psm")
        parts = [PREFIX + whole[begin:one], SUFFIX + whole[two:end]]
        outputs.append(b"".join([*(parts if forms[-1] == "psm" else parts[::-1]), MIDDLE, whole[one:two]]))
    plain = np.array(forms) == "plain"
    columns = [pa.array(units), pa.array(forms, pa.string()), pa.array(prefix, mask=plain), pa.array(middle, mask=plain)]
    return pa.StructArray.from_arrays([*columns, pa.array(outputs, pa.string())], fields=list(_TYPE))


def rearrange(text: str | Column, key: Column, *, plain_percent: int = 10, spm_percent: int = 20) -> Column:
    """Units, form, lengths of prefix and middle (null if plain), and the rearranged text.

    key: a string that fixes the random draws of its row.
    """

    @F.arrow_udf(RESULT)
    def rearranged(texts: pa.Array, one: pa.Array, two: pa.Array, three: pa.Array, four: pa.Array) -> pa.Array:
        draws = [d.to_numpy(zero_copy_only=False) for d in (one, two, three, four)]
        done = [
            _rearranged(texts.slice(a, b - a), [d[a:b] for d in draws], plain_percent, spm_percent) for a, b in portions(texts)
        ]
        return pa.concat_arrays(done) if done else pa.array([], _TYPE)

    digest = F.sha2(F.coalesce(key, F.lit("")), 256)
    return rearranged(text, *(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))


def restore(output: str | Column, form: str | Column) -> Column:
    """The original text of a rearranged one."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")  # nothing stands before the first mark
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
