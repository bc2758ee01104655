"""Typed accessors for job configuration. Validation failures raise a ValueError naming the field."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from typing import Any

from partyframe.operators.alignment import JointTable
from partyframe.operators.fitted import Transformer


class JobConfig:
    """The `task_config` of a request. Optional fields set to null are treated as unset.

    `aligned` maps input fields to joint tables the caller has already built, and
    `quarantined` counts the records quarantined per party while reading the inputs.
    A preparation job calls `on_fit` with its fitted transformer after committing its output files.
    """

    def __init__(
        self,
        values: object,
        description: str = "task_config",
        aligned: Mapping[str, JointTable] | None = None,
        on_fit: Callable[[Transformer], None] | None = None,
    ):
        if not isinstance(values, Mapping):
            raise ValueError(f"{description} must be an object")
        self._values = values
        self.aligned = aligned or {}
        self.on_fit = on_fit
        self.quarantined: Counter[str] = Counter()

    def has(self, name: str) -> bool:
        return self._values.get(name) is not None

    def optional(self, *names: str, default: Any = None) -> Any:
        """Return the first non-null value among the given field aliases, or `default` if none is set."""
        return next((self._values[name] for name in names if self.has(name)), default)

    def required(self, name: str) -> Any:
        if name not in self._values:
            raise ValueError(f"missing field: {name}")
        return self._values[name]

    def text(self, name: str) -> str:
        return _validate_text(name, self.required(name))

    def flag(self, name: str, default: bool = False) -> bool:
        value = self.optional(name, default=default)
        if not isinstance(value, bool):
            raise ValueError(f"{name} must be true or false, not {value!r}")
        return value

    def positive_number(self, name: str, default: float) -> float:
        value = self.optional(name, default=default)
        if (
            isinstance(value, bool)
            or not isinstance(value, (int, float))
            or not value > 0
        ):
            raise ValueError(f"{name} must be a number above 0, not {value!r}")
        return value

    def mapping(self, name: str) -> Mapping[str, Any]:
        """Return an optional object field, defaulting to an empty mapping."""
        value = self.optional(name, default={})
        if not isinstance(value, Mapping):
            raise ValueError(f"{name} must be an object, not {value!r}")
        return value

    def names(self, name: str) -> list[str]:
        """Return a required field as a non-empty list of unique column names."""
        return validate_names(name, self.required(name))

    def per_party(self, name: str) -> Mapping[str, Any]:
        value = self.required(name)
        if not isinstance(value, Mapping) or not value:
            raise ValueError(
                f"{name} must be an object with an entry for each party, not {value!r}"
            )
        return value

    def paths(self, name: str) -> dict[str, str]:
        """Return a required field as a mapping from party to path."""
        return {
            party: _validate_text(f"{name} of {party}", path)
            for party, path in self.per_party(name).items()
        }

    def require_same_parties(self, *names: str) -> None:
        parties_by_field = {name: sorted(self.per_party(name)) for name in names}
        if len({tuple(parties) for parties in parties_by_field.values()}) > 1:
            raise ValueError(
                f"these fields must name the same parties: {parties_by_field}"
            )


def validate_names(field: str, value: object) -> list[str]:
    """Validate and return `value` as a non-empty list of unique column names."""
    if not isinstance(value, (list, tuple)) or not value:
        raise ValueError(
            f"{field} must be a list of one or more column names, not {value!r}"
        )
    names = [_validate_text(f"each entry of {field}", name) for name in value]
    if len(set(names)) < len(names):
        raise ValueError(f"{field} names a column twice: {names}")
    return names


def _validate_text(field: str, value: object) -> str:
    if not isinstance(value, str) or not value:
        raise ValueError(f"{field} must be a non-empty text, not {value!r}")
    return value
