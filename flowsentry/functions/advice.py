"""Defensive advice for a shifted flow feature, chosen by its lower-cased name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Advice texts, first matching rule wins; {f} is the feature name.
PORT_ADVICE = "Block or rate-limit specific destination port anomalies relating to {f}."
PAYLOAD_ADVICE = "Deploy Deep Packet Inspection (DPI) to block payloads with unexpected {f}."
FLAG_ADVICE = "Strengthen firewall rules for TCP control flags, specifically monitoring {f}."
TIMEOUT_ADVICE = "Implement connection timeouts to mitigate low-and-slow evasions utilizing {f}."
SIGNATURE_ADVICE = "Update IDS signatures to monitor baseline deviation for {f}."


def _fill(template: str, feature: Column) -> Column:
    head, tail = template.split("{f}")
    return F.concat(F.lit(head), feature, F.lit(tail))


def advice_text(feature: Column) -> Column:
    g = F.lower(feature)
    return (F.when(g.contains("port"), _fill(PORT_ADVICE, feature))
            .when(g.contains("length") | g.contains("size"), _fill(PAYLOAD_ADVICE, feature))
            .when(g.contains("flag"), _fill(FLAG_ADVICE, feature))
            .when(g.contains("duration") | g.contains("time"), _fill(TIMEOUT_ADVICE, feature))
            .otherwise(_fill(SIGNATURE_ADVICE, feature)))
