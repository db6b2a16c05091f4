"""Detect and redact personally identifiable information (PII).

Pattern matching detects emails, IP addresses, card numbers and international phone numbers. A
skip-chain conditional random field also tags names and other sensitive numbers: those introduced
by a context cue, plus any other mention in the document that repeats or resembles one of them or
part of a pattern match.
"""

from tasteloom.llm.pii.operators import (
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)

__all__ = ["find_personal_data", "fit_tagger", "redact_personal_data"]
