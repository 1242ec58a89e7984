"""Spark SQL expressions for finding and replacing text spans, with offsets in code points.

To avoid quadratic time on long texts with many spans, array scans use square-root decomposition:
an array of length n is processed in about sqrt(n) groups.
"""

from __future__ import annotations

from collections.abc import Callable


def let(body: str, **bindings: str) -> str:
    """Bind names for use in ``body``. Each is evaluated once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def distinct(values: str) -> str:
    """Sort and deduplicate ``values``. Avoids ``array_distinct``, which is quadratic on structs."""
    deduplicated = (
        "filter(_sorted, (_value, _n) -> NOT _value <=> get(_sorted, _n - 1))"
    )
    return let(deduplicated, _sorted=f"sort_array({values})")


def regex_match_spans(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches of a Java regex, as ``start, end, value``."""
    literal = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spans = """transform(_found, (_value, _n) -> named_struct(
        'start', _reached[_n + 1] - length(_value), 'end', _reached[_n + 1], 'value', _value))"""
    strides = "transform(_found, (_value, _n) -> length(_gaps[_n]) + length(_value))"
    return let(
        spans,
        _found=f"regexp_extract_all({text}, {literal}, 0)",
        _gaps=f"if(size(_found) = 0, array(), split({text}, {literal}))",
        _reached=_prefix_scan(strides, "{0} + {1}"),
    )


def replaced(text: str, spans: str, replacement: Callable[[str, str], str]) -> str:
    """Replace ``spans`` in ``text``. The spans must be sorted by ``start`` and have an ``end``.

    Each span is trimmed where it overlaps earlier ones, and skipped if they fully cover it.
    ``replacement`` receives SQL expressions for the span and its trimmed length.
    """
    start = "greatest(_spans[_n].start, _covered[_n])"
    prefix = f"substring(_part, _covered[_n] - _covered[_group[0]] + 1, {start} - _covered[_n])"
    replacement_expr = replacement("_spans[_n]", f"_spans[_n].end - {start}")
    segment = f"{prefix} || if(_spans[_n].end > {start}, {replacement_expr}, '')"
    length = "_covered[element_at(_group, -1) + 1] - _covered[_group[0]]"
    group = let(
        f"array_join(transform(_group, _n -> {segment}), '')",
        _part=f"substring(_text, _covered[_group[0]] + 1, {length})",
    )
    suffix = "substring(_text, element_at(_covered, -1) + 1)"
    return let(
        f"array_join(transform({_index_groups('_spans')}, _group -> {group}), '') || {suffix}",
        _text=text,
        _spans=spans,
        _covered=_prefix_scan("_spans.end", "greatest({0}, {1})"),
    )


def _index_groups(values: str) -> str:
    count = f"size({values})"
    step = f"int(sqrt({count}) + 1)"
    group = f"sequence(_head, least(_head + {step}, {count}) - 1)"
    groups = f"transform(sequence(0, {count} - 1, {step}), _head -> {group})"
    return f"if({count} = 0, cast(array() AS array<array<int>>), {groups})"


def _prefix_scan(values: str, combine: str) -> str:
    """Compute the running ``combine`` of an integer array, with a leading 0 as the seed."""
    total = combine.format("_total", "_values[_i]")
    group_seeds = f"""aggregate(_groups, array(0), (_seen, _members) -> array_append(
        _seen, aggregate(_members, element_at(_seen, -1), (_total, _i) -> {total})))"""
    next_value = combine.format(
        "coalesce(try_element_at(_seen, -1), _carried[_g])", "_values[_i]"
    )
    group_scan = f"""aggregate(
        _members, cast(array() AS array<int>), (_seen, _i) -> array_append(_seen, {next_value}))"""
    return let(
        f"array_prepend(flatten(transform(_groups, (_members, _g) -> {group_scan})), 0)",
        _values=values,
        _groups=_index_groups("_values"),
        _carried=group_seeds,
    )
