"""Secret masking for free text (load errors, run logs, service dumps).

Applied as built-in column expressions, so it runs in the JVM on whole
columns. ``(?U)`` gives ``\\w``, ``\\d`` and ``\\b`` their Unicode meaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***REDACTED***"

# The secret shapes, masked in this order:
# 1. chat bot tokens: a word of 6+ digits, ':' and 30+ of [A-Za-z0-9_-];
# 2. provider keys: 'sk-' + 20+ alphanumerics, 'gh' + one of p/o/s/u/r + '_' + 20+ alphanumerics,
#    'AIza' + 20+ of [A-Za-z0-9_-], 'xox' + one of b/a/p/r/s + '-' + 10+ of [A-Za-z0-9-];
# 3. the password of 'scheme://user:password@' (user kept);
# 4. the value of a secret-named key ('...token', '...secret', '...password', '...passwd',
#    '...api key', '...private key', '...access key', joined by '_', '-' or nothing),
#    after '=' or ':' with optional spaces around it and an optional '"' (key kept).
BOT_TOKEN = r"(?U)\b\d{6,}:[A-Za-z0-9_-]{30,}\b"
PROVIDER_KEY = (r"(?U)\b(?:sk-[A-Za-z0-9]{20,}|gh[posur]_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{20,}"
                r"|xox[baprs]-[A-Za-z0-9-]{10,})\b")
SECRET_NAMES = ("token", "secret", "password", "passwd", "api key", "private key", "access key")
_NAMES = "|".join(name.replace(" ", "[-_]?") for name in SECRET_NAMES)
SECRET_VALUE = rf"""(?iU)((?:{_NAMES})\s*[:=]\s*"?)[^\s"',]+"""


def _mask_login(after_scheme: Column) -> Column:
    """Mask the password of the text that follows ``://``.

    The address ends at a slash or white space. What stands before its last ``@`` is the login, and the password is
    all of it after the first colon, so a password may itself hold colons and ``@``.
    """
    address = F.regexp_extract(after_scheme, r"^[^\s/]+", 0)
    login = F.length(address) - F.length(F.substring_index(address, "@", -1)) - 1
    colon = F.instr(address, ":")
    masked = F.concat(F.substr(after_scheme, F.lit(1), colon), F.lit(MASK), F.substr(after_scheme, login + 1))
    return F.when((colon > 0) & (colon < login), masked).otherwise(after_scheme)


def redact(c) -> Column:
    """Text with known secret shapes masked; NULL stays NULL and clean text is unchanged."""
    t = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(t, BOT_TOKEN, MASK)
    t = F.regexp_replace(t, PROVIDER_KEY, MASK)
    t = F.array_join(F.transform(F.split(t, "://"), lambda part, i: F.when(i == 0, part).otherwise(_mask_login(part))), "://")
    return F.regexp_replace(t, SECRET_VALUE, "$1" + MASK)
