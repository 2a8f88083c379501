"""SQL text for spans within one string, at a cost that stays near linear in their number."""

from __future__ import annotations

from collections.abc import Callable

#: Characters in one chunk of a text that is cut at many places.
CHUNK = 1024


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running(items: str, step: Callable[[str, str], str], start: int) -> str:
    """The array of running results of ``step`` over an array of integers, beginning with ``start``.

    Appending copies an array, so the items are taken in blocks of about the square root of
    their number; then each block continues from the end of the one before.
    """
    def scan(values: str, last: Callable[[str], str]) -> str:
        return (f"aggregate({values}, cast(array() as array<int>), (s, v) -> "
                f"concat(s, array({step(f'coalesce(try_element_at(s, -1), {start})', last('v'))})))")

    blocks = (f"transform(sequence(0, greatest(size(items) - 1, 0) div width), "
              f"i -> {scan('slice(items, i * width + 1, width)', lambda v: v)})")
    heads = f"concat(array({start}), {scan('blocks', lambda v: f'coalesce(try_element_at({v}, -1), {start})')})"
    joined = f"flatten(zip_with(blocks, slice({heads}, 1, size(blocks)), (block, head) -> transform(block, v -> {step('head', 'v')})))"
    return let("items", items, let("width", "greatest(32, cast(sqrt(size(items)) as int))", let("blocks", blocks, joined)))


def add(a: str, b: str) -> str:
    return f"{a} + {b}"


def greatest(a: str, b: str) -> str:
    return f"greatest({a}, {b})"


def least(a: str, b: str) -> str:
    return f"least({a}, {b})"


def matches(text: str, pattern: str) -> str:
    """All matches of ``pattern`` as structs of start, end, the match ``m`` and up to 24 characters ``before`` it.

    Places come from adding up the lengths of the matches and of the gaps between them.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    found = (f"zip_with(regexp_extract_all({text}, '{quoted}', 0), split({text}, '{quoted}', -1), "
             "(m, gap) -> struct(m, right(gap, 24) AS before, char_length(gap) + char_length(m) AS size))")
    ends = running("transform(found, f -> f.size)", add, 0)
    return let("found", f"filter({found}, f -> f.m is not null)",
               f"zip_with(found, {ends}, (f, at) -> struct(at - char_length(f.m) AS start, at AS end, f.m AS m, f.before AS before))")


def apart(spans: str, known: str) -> str:
    """Those of ``spans`` that overlap none of ``known``; both are arrays of structs that begin with start and end."""
    marks = (f"array_sort(concat(transform({known}, k -> struct(k.start AS start, k.end AS end, -1 AS place)), "
             f"transform({spans}, (x, i) -> struct(x.start AS start, x.end AS end, i AS place))))")
    reach = running("transform(marks, k -> if(k.place < 0, k.end, 0))", greatest, 0)
    ahead = f"reverse({running('transform(reverse(marks), k -> if(k.place < 0, k.start, 2147483647))', least, 2147483647)})"
    free = (f"filter(zip_with(marks, zip_with({reach}, {ahead}, (r, a) -> struct(r AS reach, a AS ahead)), (k, a) -> "
            "if(k.place >= 0 and a.reach <= k.start and a.ahead >= k.end, k.place, null)), k -> k is not null)")
    return f"if(size({known}) = 0, {spans}, {let('marks', marks, f'transform({free}, k -> get({spans}, k))')})"


def replaced(text: str, spans: str) -> str:
    """``text`` with the kind of each of ``spans`` in its place, as in ``<email>``; of overlapping spans the first names all."""
    first, last = f"start div {CHUNK}", f"stop div {CHUNK}"
    within = f"substring(get(chunks, {first}), start % {CHUNK} + 1, stop - start)"
    across = (f"concat(coalesce(substring(get(chunks, {first}), start % {CHUNK} + 1), ''), "
              f"array_join(slice(chunks, {first} + 2, {last} - {first} - 1), ''), "
              f"coalesce(substring(get(chunks, {last}), 1, stop % {CHUNK}), ''))")

    def cut(start: str, stop: str) -> str:
        return let("start", start, let("stop", stop, f"if({first} = {last}, coalesce({within}, ''), {across})"))

    reach = f"concat(array(0), {running('transform(sorted, s -> s.end)', greatest, 0)})"
    parts = f"zip_with(sorted, slice(reach, 1, size(sorted)), (s, r) -> if(s.start < r, '', concat({cut('r', 's.start')}, '<', s.kind, '>')))"
    whole = f"concat(array_join({parts}, ''), {cut('element_at(reach, -1)', f'char_length({text})')})"
    return let("sorted", f"array_sort(transform({spans}, s -> struct(s.start AS start, s.end AS end, s.kind AS kind)))",
               let("reach", reach, let("chunks", f"regexp_extract_all({text}, '(?s).{{1,{CHUNK}}}+', 0)", whole)))
