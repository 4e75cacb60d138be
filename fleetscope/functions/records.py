"""Arrow rows as Python records, a column at a time."""

from __future__ import annotations

import pyarrow as pa


def _plain(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def values(column: pa.Array) -> list:
    """``column.to_pylist()``, but nested values are put together from whole columns, which takes a fraction of the time."""
    kind = column.type
    if pa.types.is_struct(kind) and kind.num_fields and len({field.name for field in kind}) == kind.num_fields:
        names = [field.name for field in kind]
        found = [dict(zip(names, row)) for row in zip(*(values(column.field(i)) for i in range(kind.num_fields)))]
    elif pa.types.is_list(kind) or pa.types.is_large_list(kind):
        ends = _plain(column.offsets)
        items = values(column.values.slice(ends[0], ends[-1] - ends[0]))
        found = [items[start - ends[0]:end - ends[0]] for start, end in zip(ends, ends[1:])]
    elif pa.types.is_string(kind) or pa.types.is_large_string(kind):
        return _plain(column)
    elif not column.null_count and (pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_boolean(kind)):
        return _plain(column)
    elif len(column) and not column.null_count and kind == pa.timestamp("us", "UTC"):
        zone = column[0].as_py().tzinfo
        return [instant.replace(tzinfo=zone) for instant in _plain(column.cast(pa.timestamp("us")))]
    else:
        return column.to_pylist()
    if column.null_count:
        found = [value if valid else None for value, valid in zip(found, _plain(column.is_valid()))]
    return found


def records(batch: pa.RecordBatch) -> list[dict]:
    """The rows of ``batch``, as ``to_pylist`` gives them."""
    if not batch.num_columns:
        return batch.to_pylist()
    return [dict(zip(batch.schema.names, row)) for row in zip(*map(values, batch.columns))]
