"""The structure of stored claims: which values lie at which path."""

from __future__ import annotations

import json
from collections import Counter
from typing import Any

from attestlake.functions.claims import _TOKEN

# Kinds of values; null is counted on its own.
KINDS = ("array", "boolean", "integer", "number", "object", "string")
_KIND_OF = {list: "array", bool: "boolean", int: "integer", float: "number", dict: "object", str: "string", type(None): None}
# Numbers may have any length; only whether they are whole matters.
_NUMBERS = {"parse_int": lambda _: 0, "parse_float": lambda _: 0.0}


def _parsed(claim: str) -> Any:
    try:
        return json.loads(claim, **_NUMBERS)
    except RecursionError:
        return _parsed_deep(claim)


def _parsed_deep(claim: str) -> Any:
    """The same value, built with a list of open containers in place of recursion."""
    root: list = []
    opened, keys, at, key_next = [root], [None], 0, False
    while token := _TOKEN.match(claim, at):
        text, mark = claim[at : token.end()].strip(), token[1]
        at = token.end()
        if mark in ("]", "}"):
            opened.pop()
            keys.pop()
            key_next = False
        elif mark == ",":
            key_next = isinstance(opened[-1], dict)
        elif mark == ":":
            key_next = False
        elif key_next:
            keys[-1] = json.loads(text)
        else:
            value = {"[": [], "{": {}}[mark] if mark else json.loads(text, **_NUMBERS)
            if isinstance(opened[-1], dict):
                opened[-1][keys[-1]] = value
            else:
                opened[-1].append(value)
            if mark:
                opened.append(value)
                keys.append(None)
                key_next = mark == "{"
    return root[0]


def _step(key: str) -> str:
    """A key as one step of a path; half of a surrogate pair becomes U+FFFD."""
    key = key.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return "/" + key.replace("~", "~0").replace("/", "~1")


def value_paths(claim: str) -> Counter[tuple[str, str | None]]:
    """How many values of each kind lie at each path of a JSON object or array.

    A path lists the keys from the outermost on, each after a ``/``; all elements
    of an array share the step ``*``. Of a key that an object has twice, the last
    value counts.
    """
    found: Counter[tuple[str, str | None]] = Counter()
    pending = [("", _parsed(claim))]
    while pending:
        path, value = pending.pop()
        items = ((path + _step(k), v) for k, v in value.items()) if isinstance(value, dict) else ((path + "/*", v) for v in value)
        for inner, held in items:
            found[inner, _KIND_OF[type(held)]] += 1
            if isinstance(held, (dict, list)):
                pending.append((inner, held))
    return found
