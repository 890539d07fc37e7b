"""Column roles of a loan table.

Operators take the roles as arguments; :data:`LOANS` is the preset for the
delivered loan tables.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LoanSchema:
    id_col: str = "loan_id"
    label: str = "defaulted"
    numeric: tuple[str, ...] = (
        "age",
        "income",
        "loan_amount",
        "credit_score",
        "months_employed",
        "num_credit_lines",
        "interest_rate",
        "loan_term",
        "dti_ratio",
    )
    flags: tuple[str, ...] = ("has_mortgage", "has_dependents", "has_co_signer")
    categoricals: tuple[str, ...] = ("education", "employment_type", "marital_status", "loan_purpose")

    @property
    def base_features(self) -> list[str]:
        """Numeric columns then flags: the features that exist before encoding."""
        return list(self.numeric) + list(self.flags)


LOANS = LoanSchema()
