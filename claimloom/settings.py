"""Pipeline run configuration."""

from dataclasses import dataclass

RECORD_TYPES = ("ip", "op")


@dataclass(frozen=True)
class Settings:
    """Configurable parameters for a pipeline run.

    Attributes:
        payment_year: Payment year for risk scores; diagnoses come from the previous year.
        model_version: Risk model whose mappings and coefficients apply.
        strict_hierarchy: Drop every superseded risk category, instead of replacing it with the
            lexicographically first category that supersedes it.
        record_type: Whether to use the inpatient ("ip") or outpatient ("op") default category as
            a diagnosis's principal category.
        include_professional: Assign professional claim lines to their enclosing encounter, in
            addition to facility claim lines.
        first_year: First calendar year to generate member months for.
        last_year: Last calendar year to generate member months for.
        dxccsr_version: Release version of the diagnosis category map.
        prccsr_version: Release version of the procedure category map.
    """

    payment_year: int = 2023
    model_version: str = "CMS-HCC-V24"
    strict_hierarchy: bool = False
    record_type: str = "ip"
    include_professional: bool = False
    first_year: int = 2013
    last_year: int = 2023
    dxccsr_version: str = "2023.1"
    prccsr_version: str = "2023.1"

    def __post_init__(self) -> None:
        if self.record_type not in RECORD_TYPES:
            raise ValueError(
                f"record_type must be one of {RECORD_TYPES}, not {self.record_type!r}"
            )
        if self.first_year > self.last_year:
            raise ValueError("first_year must not be after last_year")

    @property
    def collection_year(self) -> int:
        """The year whose claims and coverage determine the payment year's risk scores."""
        return self.payment_year - 1


DEFAULT_SETTINGS = Settings()
