"""Strict JSON parsing that rejects malformed input Spark would otherwise accept."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The key is random so that producers cannot forge it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_json_strict(text: Column, fields: Sequence[str] = ()) -> Column:
    """Parse JSON into a one-element array, holding null unless ``text`` is exactly one object matching ``fields``.

    ``from_json`` ignores anything after the first value, so the text is parsed as the first element of an array whose
    second and last element is a sentinel. Input that closes the array early cannot forge the sentinel, and cannot
    reopen the array either, because the sentinel is also its key. Returning an array lets callers reuse the value,
    through ``transform`` or a generator, while parsing it only once.
    """

    def extract_single_value(envelope: Column) -> Column:
        values = envelope[_SENTINEL]
        return F.when(
            envelope["misfit"].isNull()
            & (F.size(values) == 2)
            & F.get(values, 1)[_SENTINEL],
            F.get(values, 0),
        )

    envelope_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_schema = ", ".join([*fields, f"{_SENTINEL}: boolean"])
    parsed = F.from_json(
        envelope_json,
        f"{_SENTINEL} array<struct<{element_schema}>>, misfit string",
        _JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), extract_single_value)
