"""Dates written out in Spanish for executive reports.

The names are looked up in literal arrays inside the JVM, so labelling runs in generated
code with no Python per row. Spark's own ``date_format`` writes English names only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday first, lower case with precomposed accents.
WEEKDAYS = ("lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo")
# Month names, January first; September is written "setiembre".
MONTHS = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "setiembre", "octubre", "noviembre", "diciembre",
)
# Three-letter weekday and month abbreviations used by the short style, without dots.
WEEKDAYS_SHORT = ("lun", "mar", "mié", "jue", "vie", "sáb", "dom")
MONTHS_SHORT = ("ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "set", "oct", "nov", "dic")

STYLES = ("custom", "long", "executive", "full", "short")


def _pick(names: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def date_label(date: Column | str, style: str) -> Column:
    """The Spanish label of ``date`` in one of :data:`STYLES`.

    * ``custom``: ``01 viernes, junio 2018``
    * ``long``: ``viernes, 1 de junio de 2018``
    * ``executive``: ``viernes 01, junio de 2018``
    * ``full``: ``viernes 01 de junio del 2018``
    * ``short``: ``vie 01-jun 2018``
    """
    d = F.col(date) if isinstance(date, str) else date
    wd = _pick(WEEKDAYS, F.weekday(d) + 1)
    mon = _pick(MONTHS, F.month(d))
    dd = F.date_format(d, "dd")
    yyyy = F.lpad(F.year(d).cast("string"), 4, "0")
    if style == "custom":
        parts = [dd, F.lit(" "), wd, F.lit(", "), mon, F.lit(" "), yyyy]
    elif style == "long":
        parts = [wd, F.lit(", "), F.dayofmonth(d).cast("string"), F.lit(" de "), mon, F.lit(" de "), yyyy]
    elif style == "executive":
        parts = [wd, F.lit(" "), dd, F.lit(", "), mon, F.lit(" de "), yyyy]
    elif style == "full":
        parts = [wd, F.lit(" "), dd, F.lit(" de "), mon, F.lit(" del "), yyyy]
    elif style == "short":
        wd_s = _pick(WEEKDAYS_SHORT, F.weekday(d) + 1)
        mon_s = _pick(MONTHS_SHORT, F.month(d))
        parts = [wd_s, F.lit(" "), dd, F.lit("-"), mon_s, F.lit(" "), yyyy]
    else:
        raise ValueError(f"unknown style {style!r}; expected one of {STYLES}")
    return F.concat(*parts)
