"""Categorise licenses and evaluate SPDX expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterable

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)

# License families by category. Labels are assigned to a family by longest prefix match.
_FAMILIES_BY_CATEGORY = {
    "public-domain": "0bsd cc0 public-domain unlicense",
    "permissive": "apache artistic bsd bsl cc-by isc mit postgresql python zlib",
    "weak-copyleft": "cddl epl lgpl mpl",
    "copyleft": "agpl cc-by-sa eupl gfdl gpl odbl",
    "restricted": "busl cc-by-nc cc-by-nd sspl",
    "proprietary": "all-rights-reserved proprietary",
}
_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in _FAMILIES_BY_CATEGORY.items()
    for family in families.split()
}
# Exceptions that let other code link to a copyleft work.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

OPERATOR_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def normalize_spdx_id(identifier: str) -> str:
    """Return an SPDX identifier's short label, e.g. ``gpl-3`` for ``GPL-3.0-or-later`` or ``cc-by-nc`` for ``CC-BY-NC-4.0``."""
    label = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower())
    return re.sub(r"-[\d.]+$", "", label) if label.startswith("cc") else label


def get_license_category(label: str) -> str:
    families = [
        family for family in _CATEGORY_BY_FAMILY if f"{label}-".startswith(f"{family}-")
    ]
    return _CATEGORY_BY_FAMILY[max(families, key=len)] if families else "unknown"


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert lowercase infix tokens to postfix order using the shunting-yard algorithm.

    Parsing stops at the first token that cannot continue the expression, so trailing text is ignored.

    Raises:
        ValueError: if an operand is missing or a parenthesis is unclosed.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in OPERATOR_PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in OPERATOR_PRECEDENCE:
            while (
                operator_stack
                and OPERATOR_PRECEDENCE.get(operator_stack[-1], 0)
                >= OPERATOR_PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("incomplete license expression")
    return output + operator_stack[::-1]


def evaluate(postfix: Iterable[str]) -> tuple[list[str], str]:
    """Return the sorted license labels in a postfix expression and the least restrictive category it allows.

    ``OR`` takes the less restrictive operand, ``AND`` the more restrictive; a linking exception makes copyleft weak.
    """
    stack: list[tuple[set[str], str]] = []
    for token in postfix:
        if token not in OPERATOR_PRECEDENCE:
            stack.append(
                (
                    {normalize_spdx_id(token)},
                    get_license_category(normalize_spdx_id(token)),
                )
            )
            continue
        (right_labels, right_category), (labels, left_category) = (
            stack.pop(),
            stack.pop(),
        )
        if token == "with":
            is_linking_exception = all(
                label.startswith(_LINKING_EXCEPTIONS) for label in right_labels
            )
            stack.append(
                (
                    labels,
                    (
                        "weak-copyleft"
                        if is_linking_exception and left_category == "copyleft"
                        else left_category
                    ),
                )
            )
        else:
            labels |= right_labels
            stack.append(
                (
                    labels,
                    (min if token == "or" else max)(
                        left_category, right_category, key=LICENSE_CATEGORIES.index
                    ),
                )
            )
    labels, category = stack.pop()
    return sorted(labels), category
