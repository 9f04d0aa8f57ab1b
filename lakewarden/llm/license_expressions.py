"""Parse and evaluate SPDX licence expressions: identifiers with AND, OR, WITH and parentheses."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]++(?:[.:-][a-z0-9]++)*+\+?)")


@dataclass(frozen=True)
class LicenseTerms:
    """An evaluated expression: its normalised text, its licences and whether use is permitted."""

    expression: str
    licenses: frozenset[str]
    permitted: bool


def evaluate_license_expression(
    line: str, is_permitted: Callable[[str, str | None], bool]
) -> LicenseTerms | None:
    """Evaluate the expression at the start of a lowercase line, or return None if it is malformed.

    ``is_permitted(licence, exception)`` checks a single licence. WITH has the highest precedence,
    then AND (both operands must be permitted), then OR (at least one must be). Trailing text, such
    as prose or a comment terminator, is ignored.
    """
    tokens = _tokenize(line)
    postfix = _to_postfix(tokens)
    if postfix is None:
        return None
    licenses: set[str] = set()

    def evaluate(operand: str | bool, exception: str | None = None) -> bool:
        if isinstance(operand, bool):
            return operand
        licenses.add(operand)
        return is_permitted(operand, exception)

    stack: list[str | bool] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (all if token == "and" else any)([evaluate(left), evaluate(right)])
            )
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(evaluate(left, right))
        else:
            return None
    permitted = evaluate(stack.pop())
    expression = " ".join(
        token.upper() if token in _PRECEDENCE else token for token in tokens
    )
    return LicenseTerms(
        expression.replace("( ", "(").replace(" )", ")"), frozenset(licenses), permitted
    )


def _tokenize(line: str) -> list[str]:
    """Read tokens from the start of the line while operands and operators alternate."""
    tokens, pos, expects_operand = [], 0, True
    while match := _TOKEN_PATTERN.match(line, pos):
        token, pos = match[1], match.end()
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            break
        tokens.append(token)
        expects_operand = token in _PRECEDENCE or token == "("
    return [] if expects_operand else tokens


def _to_postfix(tokens: list[str]) -> list[str] | None:
    """Convert infix tokens to postfix using the shunting-yard algorithm.

    Return None if there are no tokens or the parentheses are unbalanced.
    """
    output, operators = [], []
    for token in tokens:
        if token in _PRECEDENCE or token == ")":
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE.get(
                token, 1
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
            elif operators:
                operators.pop()
            else:
                return None
        else:
            (operators if token == "(" else output).append(token)
    return None if not tokens or "(" in operators else output + operators[::-1]
