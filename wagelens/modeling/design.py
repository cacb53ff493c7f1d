"""Specification of a model's label and feature columns."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Design:
    """Column names of a model's label, encoded categorical features and numeric features."""

    label: str
    categories: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns, categorical followed by numeric."""
        return self.categories + self.numbers

    def without(self, *features: str) -> "Design":
        """Return a copy of this design without the given features."""
        return Design(
            self.label,
            tuple(name for name in self.categories if name not in features),
            tuple(name for name in self.numbers if name not in features),
        )
