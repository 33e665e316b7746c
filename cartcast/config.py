"""Defaults of the purchase-intent task and the feature names derived from them."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureConfig:
    """Every constant that fixes the windows, codes and feature names.

    Days count from ``origin`` as day 1.  A cutoff day ``c`` fixes both windows:
    features use days ``c - lookback .. c`` and labels days ``c + 1 .. c + horizon``,
    all bounds inclusive.
    """

    category: int = 8
    origin: str = "2016-01-01"
    cutoff: int = 101
    lookback: int = 50
    horizon: int = 5
    lags: tuple[int, ...] = (1, 2, 3)
    spans: tuple[int, ...] = (3, 5, 7, 10, 14, 50)
    action_types: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    browse_type: int = 1
    cart_type: int = 2
    remove_type: int = 3
    order_type: int = 4

    def feature_days(self, cutoff: int | None = None) -> tuple[int, int]:
        c = self.cutoff if cutoff is None else cutoff
        return c - self.lookback, c

    def label_days(self, cutoff: int | None = None) -> tuple[int, int]:
        c = self.cutoff if cutoff is None else cutoff
        return c + 1, c + self.horizon

    # --- feature names -------------------------------------------------
    def type_columns(self) -> list[str]:
        return [f"utype_{k}" for k in self.action_types]

    def lag_columns(self) -> list[str]:
        """``t{k}_{j}``: type k on day ``cutoff - j + 1``; type varies fastest."""
        return [f"t{k}_{j}" for j in self.lags for k in self.action_types]

    def span_columns(self) -> list[str]:
        """``t{k}_l_{n}``: type k on days ``cutoff - n .. cutoff``; type varies fastest."""
        return [f"t{k}_l_{n}" for n in self.spans for k in self.action_types]

    def recency_columns(self) -> list[str]:
        return self.lag_columns() + self.span_columns()

    def recency_list_columns(self) -> list[str]:
        """The wide set keeps one six-count list per lag and per span."""
        return [f"t_{j}" for j in self.lags] + [f"t_l_{n}" for n in self.spans]


PRODUCT_COLUMNS = ["a1", "a2", "a3", "brand"]
SEX_COLUMNS = ["sex_0", "sex_1", "sex_2"]
AGE_FLAG_COLUMNS = ["age_d1", "age_1", "age_2", "age_3", "age_4", "age_5", "age_6"]
USER_FEATURE_COLUMNS = SEX_COLUMNS + AGE_FLAG_COLUMNS + ["user_lv_cd"]
REVIEW_COLUMNS = ["comment_num", "has_bad_comment", "bad_comment_rate"]
# Product, user and review columns shared by both training sets, in output order.
STATIC_COLUMNS = PRODUCT_COLUMNS + USER_FEATURE_COLUMNS + REVIEW_COLUMNS
PAIR = ["user_id", "product_id"]

DEFAULT_CONFIG = FeatureConfig()
