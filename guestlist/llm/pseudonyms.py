"""Replace PII in text with format-preserving pseudonyms."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from guestlist.llm.feistel import FeistelCipher
from guestlist.llm.frames import map_texts
from guestlist.llm.identifiers import PII_TYPES, PII_PREFILTER_PATTERN

_PII_PREFILTER = re.compile(PII_PREFILTER_PATTERN)


def pseudonymize(docs: DataFrame, secret: bytes, text_col: str = "text") -> DataFrame:
    """Replace PII in the text with pseudonyms and add a ``replaced`` column that lists the replacements in order.

    Each entry has the ``kind``, 0-based ``start`` and ``length``, measured in characters of the new text. Card and
    account numbers, social security and phone numbers, IP addresses and dates are validated first and mapped to valid
    values; e-mail addresses and secrets keep their format. A pseudonym depends only on the value and the ``secret``,
    so the mapping is consistent across documents, tasks and runs without a lookup table or shuffle, and distinct
    values stay distinct. Anyone with the secret can reverse it; see `reidentify`.

    Returns one row per input row. Null text stays null, and an existing ``replaced`` column is overwritten.
    """
    return _rewrite_documents(docs, FeistelCipher(secret), text_col)


def reidentify(docs: DataFrame, secret: bytes, text_col: str = "text") -> DataFrame:
    """Reverse `pseudonymize`. Dates are restored with two-digit days and months, and IPv6 addresses are normalized."""
    return _rewrite_documents(docs, FeistelCipher(secret, inverse=True), text_col)


def _rewrite_documents(
    docs: DataFrame, cipher: FeistelCipher, text_col: str
) -> DataFrame:
    schema = f"`{text_col}` string, replaced array<struct<kind: string, start: bigint, length: bigint>>"
    return map_texts(docs, text_col, schema, partial(_rewrite_batch, cipher))


def _rewrite_batch(cipher: FeistelCipher, texts: pa.Array) -> tuple[pa.Array, list]:
    may_contain_pii = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(
        False
    )
    rewritten, replacements = [], [[]] * len(texts)
    for row in np.flatnonzero(may_contain_pii.to_numpy(zero_copy_only=False)):
        text, replacements[row] = _rewrite_text(cipher, texts[row].as_py())
        rewritten.append(text)
    return (
        pc.replace_with_mask(texts, may_contain_pii, pa.array(rewritten, texts.type)),
        replacements,
    )


def _rewrite_text(
    cipher: FeistelCipher, text: str
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, replacements = [], []
    line_start = cursor = length_delta = 0
    for line in text.split("\n"):
        for start, end, pii_type, pseudonym in (
            _find_replacements(cipher, line) if _PII_PREFILTER.search(line) else ()
        ):
            parts += text[cursor : line_start + start], pseudonym
            replacements.append(
                (pii_type, line_start + start + length_delta, len(pseudonym))
            )
            cursor = line_start + end
            length_delta = length_delta + len(pseudonym) - (end - start)
        line_start += len(line) + 1
    return "".join(parts) + text[cursor:], replacements


def _find_replacements(
    cipher: FeistelCipher, line: str
) -> list[tuple[int, int, str, str]]:
    """Return the start, end, type and pseudonym of every valid PII value in a line, sorted by position."""
    replacements = []
    for pii_type in PII_TYPES:
        masked_parts, cursor = [], 0
        match = pii_type.pattern.search(line)
        while match:
            start, end = match.span("value")
            if pseudonym := pii_type.pseudonym(match, cipher):
                replacements.append((start, end, pii_type.name, pseudonym))
                masked_parts += line[cursor:start], "\0" * (end - start)
                cursor = end
            match = pii_type.pattern.search(line, end if pseudonym else start + 1)
        # Mask the matched spans so that later PII types cannot match them again.
        line = "".join(masked_parts) + line[cursor:]
    return sorted(replacements)
