"""The two rule sets under which terms are selected, labelled and featurised.

The training profile looks back at a start-date cohort whose outcome is known;
the scoring profile looks at terms still running on a date. They share every
operator but differ in these thresholds and in the order of their steps.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TrainingProfile:
    plans: tuple[int, ...] = (2, 6)
    # A following term cancelled fewer than this many days after this one ends counts as a cancel.
    grace_days: int = 10
    # A user's last uncancelled term that ended more than this many days ago is dropped.
    lapse_days: int = 10
    # Paused terms longer than this many days are left out.
    max_term_days: int = 31
    # Deliveries more than this many minutes off the promised time are late.
    late_minutes: int = 15


@dataclass(frozen=True)
class ScoringProfile:
    plans: tuple[int, ...] = (2,)
    grace_days: int = 5
    lapse_days: int = 10
    max_term_days: int = 31
    late_minutes: int = 15
    # Cancellations less than this many hours from the start are treated as noise.
    quick_cancel_hours: int = 96
    # The report lists terms with this many days left, both ends included.
    horizon_days: tuple[int, int] = (5, 15)


TRAINING = TrainingProfile()
SCORING = ScoringProfile()
