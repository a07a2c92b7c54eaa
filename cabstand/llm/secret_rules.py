"""Secret detection rules. Patterns use Java regex syntax."""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Rule:
    """A rule that reports the leftmost non-overlapping matches of ``pattern`` as findings of the given ``kind``.

    The secret itself is the capture ``group``, which must end the match. A match whose secret is shorter than
    ``min_length`` is dropped. ``hints`` is an optional substring prefilter: every match must contain one of them, and
    texts that contain none are skipped.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint that changes with any edit to the rule, invalidating findings from older versions."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        (":", "="),
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credential formats as documented by their issuers or the relevant standards.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----[A-Za-z0-9+/=\s\\:,.]*+"
        r"(?:(?:-[A-Za-z0-9+/=\s\\:,.]++){0,8}+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----)?",
        ("-----BEGIN",),
    ),
    Rule("session_access", r"\bASIA[A-Z0-9]{16}\b", ("ASIA",)),
    Rule(
        "named_key",
        r"""(?i)(?:access|account|private|secret|signing)_?key["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_=-]{16,})""",
        (":", "="),
        group=1,
    ),
    Rule(
        "authorization",
        r"\b(?:Bearer|Basic) ((?=[A-Za-z]*[0-9=])[A-Za-z0-9+/_.~=-]{16,})",
        ("Bearer ", "Basic "),
        1,
    ),
    Rule(
        "url_password", r"://[^\s:/@]{0,128}:([^\s/@\[]{3,256})(?=@)", ("://",), group=1
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*", (".eyJ",)),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{50,})", ("_",)),
    Rule("gitlab", r"\bglpat-[\w-]{20,}", ("glpat-",)),
    Rule("slack", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    Rule(
        "slack_webhook",
        r"hooks\.slack\.com/services/([A-Za-z0-9/]{20,})",
        ("/services/",),
        group=1,
    ),
    Rule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}", ("k_live_", "k_test_")),
    Rule("google", r"\bAIza[\w-]{35}", ("AIza",)),
    Rule("sendgrid", r"\bSG\.[\w-]{22}\.[\w-]{43}", ("SG.",)),
    Rule("npm", r"\bnpm_[A-Za-z0-9]{36}", ("npm_",)),
    Rule("pypi", r"\bpypi-AgE[\w-]{50,}", ("-AgE",)),
)

RULES = BASE_RULES + FORMAT_RULES
