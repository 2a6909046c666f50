"""Evaluate SPDX license expressions, such as ``(MIT OR Apache-2.0) AND GPL-2.0+ WITH Classpath-exception-2.0``."""

from collections.abc import Callable, Iterable


def resolve_least_restrictive(
    tokens: Iterable[str], restrictiveness: Callable[[str], float]
) -> list[str]:
    """Return the licenses that apply when the least restrictive operand of every ``or`` is chosen.

    ``tokens`` are licenses, parentheses and lowercase operators. Precedence is ``with``, then ``and``, then
    ``or``. License exceptions only add permissions, so they are skipped. Malformed expressions are parsed
    leniently: a missing operator defaults to ``and``, and unclosed parentheses are closed at the end.
    """

    def resolve_group() -> list[str]:
        options = filter(None, stack.pop())
        return min(
            options, key=lambda option: max(map(restrictiveness, option)), default=[]
        )

    # One entry per open group, holding its alternatives so far; each is a list of licenses that apply together.
    stack: list[list[list[str]]] = [[[]]]
    tokens = iter(tokens)
    for token in tokens:
        if token == "(":
            stack.append([[]])
        elif token == ")" and len(stack) > 1:
            selected = resolve_group()
            stack[-1][-1] += selected
        elif token == "or":
            stack[-1].append([])
        elif token == "with":
            next(tokens, None)
        elif token not in ("and", ")"):
            stack[-1][-1].append(token)
    while len(stack) > 1:
        selected = resolve_group()
        stack[-1][-1] += selected
    return resolve_group()
