"""Run administrator-defined regular expressions on texts of any length without crashing the JVM.

Java matches a repeated group recursively, using a few stack frames per repetition, and a stack overflow kills the
executor. The most common such groups are rewritten as character classes, which Java matches iteratively. Patterns that
still repeat a group run through `try_reflect`, where an overflow returns null for the affected text only.
"""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    lit,
    regexp_extract_all,
    split,
    try_reflect,
    when,
)

# One token of a Java regex: a quoted literal, an escape, a non-nested character class, or any other character.
_ESCAPE = r"\\(?:u[0-9a-fA-F]{4}|x[0-9a-fA-F]{2}|[xpP]\{[^}]*\}|[cpP].|.)"
_ELEMENT = re.compile(
    rf"\\Q.*?(?:\\E|\Z)|{_ESCAPE}|\[\^?+(?:\\[^Q]|[^\[\]\\])+\]|.", re.DOTALL
)
_ONE_CHARACTER_ESCAPE = re.compile(
    r"\\(?:[uxpP].+|[dDsSwWhHvVtnrfae]|[^0-9A-Za-z])", re.DOTALL
)
# The character class equivalent to Java's dot without the DOTALL (s) flag.
_DOT = r"[^\n\r\x85\u2028\u2029]"
_LEADING_FLAGS = re.compile(r"(?:\(\?[imsuU]+\))*")
_BACK_REFERENCE_OR_FLAG = re.compile(r"\\[1-9k]|\(\?[-a-zA-Z]")
# Detects a group repeated more than nine times, an upper bound of 1000 or more, or comment mode, which can hide either.
_RECURSIVE_REPEAT = re.compile(
    r"(?:\)|\\[RX])(?:[*+]|\{(?!\d(?:,\d)?\}))|,\d{4,}\}|\(\?[a-zA-Z]*x"
)
# Flags and multi-character escapes, which can stop the characters after them from matching literally.
_CHANGES_LITERALS = re.compile(r"\\[0-9ckNQ]|\(\?[-a-zA-Z]")
_LITERAL = re.compile(r"[^\\.^$|?*+()\[\]{}\ufffd]|\\[ -/:-@\[-`{-~]")
_MATCH_DELIMITER = f"<{uuid.uuid4().hex}>"


def simplify_repeated_groups(pattern: str) -> str:
    """Rewrite repeated single-character alternations, such as `(.|\\n)*`, as repeated character classes.

    Patterns whose meaning could change (backreferences, non-leading flags, nested classes) are returned unchanged.
    """
    flags = _LEADING_FLAGS.match(pattern)[0]
    tokens = _ELEMENT.findall(pattern, len(flags))
    if "[" in tokens or _BACK_REFERENCE_OR_FLAG.search(pattern, len(flags)):
        return pattern

    dot_class = r"[\s\S]" if "s" in flags else _DOT
    rewritten = []
    group_start = None
    for token, next_token in zip(tokens, [*tokens[1:], ""]):
        rewritten.append(token)
        if token == "(":
            group_start = len(rewritten) - 1
        elif token == ")" and group_start is not None:
            body = rewritten[group_start + 1 : -1]
            body = body[2:] if body[:2] == ["?", ":"] else body
            char_classes = [
                _to_char_class(alternative, dot_class) for alternative in body[::2]
            ]
            if (
                next_token in ("*", "+", "{")
                and len(body) % 2
                and set(body[1::2]) <= {"|"}
                and all(char_classes)
            ):
                rewritten[group_start:] = [f"[{''.join(char_classes)}]"]
            group_start = None
    return flags + "".join(rewritten)


def _to_char_class(token: str, dot_class: str) -> str | None:
    """Convert a token to a character class, or return None unless it matches exactly one character."""
    if token == ".":
        return dot_class
    if token.startswith("["):
        return token
    if token.startswith("\\"):
        return f"[{token}]" if _ONE_CHARACTER_ESCAPE.fullmatch(token) else None
    return None if token in "^$|?*+(){}" else rf"[\x{{{ord(token):X}}}]"


def may_overflow(pattern: str) -> bool:
    return bool(_RECURSIVE_REPEAT.search(pattern))


def extract_required_literal(pattern: str) -> str:
    """Return the longest literal substring that every match must contain, or an empty string if none is known."""
    tokens = _ELEMENT.findall(pattern)
    if "[" in tokens or _CHANGES_LITERALS.search(pattern):
        return ""
    literals, depth, in_quantifier = [""], 0, False
    for token, next_token in zip(tokens, [*tokens[1:], ""]):
        depth += (token == "(") - (token == ")")
        in_quantifier = token == "{" or (in_quantifier and token != "}")
        if token == "|" and not depth:
            return ""
        if (
            depth
            or in_quantifier
            or next_token in ("?", "*", "+", "{")
            or not _LITERAL.fullmatch(token)
        ):
            literals.append("")
        else:
            literals[-1] += token[-1]
    return max(literals, key=lambda literal: len(literal.encode()))


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches from left to right; null on null input or stack overflow."""
    pattern = simplify_repeated_groups(pattern)
    if not may_overflow(pattern):
        return regexp_extract_all(text, lit(pattern), 0)
    # Reflection wraps a JVM error in an ordinary exception, which try_reflect converts to null.
    method = lit("org.apache.commons.lang3.RegExUtils"), lit("replaceAll")
    delimited = try_reflect(
        *method, text, lit(pattern), lit(f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}")
    )
    return when(
        text.isNotNull(),
        F.filter(split(delimited, _MATCH_DELIMITER), lambda _, index: index % 2 == 1),
    )


def has_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text; null on null input or stack overflow."""
    simplified = simplify_repeated_groups(pattern)
    if may_overflow(simplified):
        return array_size(find_all_matches(text, pattern)) > 0
    # A substring prefilter is much cheaper than a regex match and rules out most texts.
    literal = extract_required_literal(pattern)
    return (
        text.contains(literal) & text.rlike(simplified)
        if literal
        else text.rlike(simplified)
    )
