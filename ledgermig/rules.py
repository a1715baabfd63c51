"""Business constants of the migration, gathered in one frozen object.

Every operator takes a ``Rules`` argument defaulting to ``DEFAULT_RULES`` so
that a run can override a code or threshold without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    # Legacy balance types whose amounts arrive in units of 1/10000.
    scaled_balance_types: tuple[int, ...] = (
        2000, 2200, 2500, 2501, 2502, 2503, 2505, 2509, 2510, 2511, 2512, 2513, 2520,
    )
    # Multiplier that turns a scaled amount into currency units (exact decimal).
    scale_factor: Decimal = Decimal("0.0001")

    # The two known 15-character flag codes of the legacy feeds.
    flag_one: str = "010000000000000"
    flag_zero: str = "000000000000000"

    # Further interior tokens rewritten in accumulator lines, e.g. (("null", "0"),)
    # to read an interior null as 0; none by default.
    inner_extra_tokens: tuple[tuple[str, str], ...] = ()

    # Field counts of a staging row (the feed fields plus the resource slot).
    balance_fields: int = 10
    accumulator_fields: int = 9
    # Longest time text the staging tables accept.
    max_time_chars: int = 20

    # Accumulator code mappings used by a migration: type exactly this, or null.
    master_type: str = "Master"

    # Legacy currency folded into the main currency during the balance load.
    legacy_currency: int = 765
    main_currency: int = 764
    legacy_bucket_offset: int = 999
    # 2037-01-01T00:00:00Z, the legacy "never expires" date; 0 marks open ended.
    far_future_expiry: int = 2114380800
    open_ended: int = 0

    # Counter resources (ids above this) carry non-positive balances in the target.
    counter_resource_floor: int = 20000000

    # Credit profile rules.
    default_profile: int = 2
    default_profile_prefix: str = "1"
    default_profile_exclude: tuple[int, ...] = (840, 764)
    main_currency_profile: int = 4
    unassigned_profile: int = 0
    new_profile_owner: int = 201
    # Null floor counts as this when looking for an existing profile.
    missing_floor_default: Decimal = Decimal("0")
    # Null floor counts as this, and a null profile limit as the next, when matching.
    match_floor_default: Decimal = Decimal("-99.99")
    match_limit_default: Decimal = Decimal("10")
    fixed_threshold_prefix: str = "|"
    # Store new profiles' fixed thresholds with the prefix, so they can match.
    store_prefixed_thresholds: bool = False

    # Target load: rejects tolerated per load file before the file loads nothing.
    balance_reject_budget: int = 2_000_000
    accumulator_reject_budget: int = 1_000_000
    # Load files hold at most this many lines.
    chunk_rows: int = 1_000_000

    # A numbering group (legacy key and resource) above this many rows is split
    # over several tasks instead of being numbered by one.
    max_group_rows: int = 2_000_000


DEFAULT_RULES = Rules()
