"""Flow-record vocabulary: the 78 flow measures, their stored column names
and the label conventions.

Flow exports name each measure by a display name such as ``Flow Bytes/s``;
the stored tables use a normalised column name (``flow_bytes_s``).  Both
spellings are needed: request bodies and saved parameter tables speak in
display names, parquet tables in column names.
"""

from __future__ import annotations

import re

# The 78 flow measures of a flow-capture export, in raw file order.
FLOW_FEATURES: tuple[str, ...] = (
    "Destination Port", "Flow Duration", "Total Fwd Packets", "Total Backward Packets",
    "Total Length of Fwd Packets", "Total Length of Bwd Packets",
    "Fwd Packet Length Max", "Fwd Packet Length Min", "Fwd Packet Length Mean", "Fwd Packet Length Std",
    "Bwd Packet Length Max", "Bwd Packet Length Min", "Bwd Packet Length Mean", "Bwd Packet Length Std",
    "Flow Bytes/s", "Flow Packets/s", "Flow IAT Mean", "Flow IAT Std", "Flow IAT Max", "Flow IAT Min",
    "Fwd IAT Total", "Fwd IAT Mean", "Fwd IAT Std", "Fwd IAT Max", "Fwd IAT Min",
    "Bwd IAT Total", "Bwd IAT Mean", "Bwd IAT Std", "Bwd IAT Max", "Bwd IAT Min",
    "Fwd PSH Flags", "Bwd PSH Flags", "Fwd URG Flags", "Bwd URG Flags",
    "Fwd Header Length", "Bwd Header Length", "Fwd Packets/s", "Bwd Packets/s",
    "Min Packet Length", "Max Packet Length", "Packet Length Mean", "Packet Length Std",
    "Packet Length Variance", "FIN Flag Count", "SYN Flag Count", "RST Flag Count",
    "PSH Flag Count", "ACK Flag Count", "URG Flag Count", "CWE Flag Count", "ECE Flag Count",
    "Down/Up Ratio", "Average Packet Size", "Avg Fwd Segment Size", "Avg Bwd Segment Size",
    "Fwd Header Length.1", "Fwd Avg Bytes/Bulk", "Fwd Avg Packets/Bulk", "Fwd Avg Bulk Rate",
    "Bwd Avg Bytes/Bulk", "Bwd Avg Packets/Bulk", "Bwd Avg Bulk Rate",
    "Subflow Fwd Packets", "Subflow Fwd Bytes", "Subflow Bwd Packets", "Subflow Bwd Bytes",
    "Init_Win_bytes_forward", "Init_Win_bytes_backward", "act_data_pkt_fwd", "min_seg_size_forward",
    "Active Mean", "Active Std", "Active Max", "Active Min",
    "Idle Mean", "Idle Std", "Idle Max", "Idle Min",
)

BENIGN = "BENIGN"
LABEL = "label"
ID_COLUMNS = ("source_file", "line_no")
DEFAULT_SEED = 42
WINDOW_LENGTH = 10

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def column_name(feature: str) -> str:
    """Stored column name of a display name: lower case, every run of other
    characters replaced by one underscore, none at the ends."""
    return _NON_ALNUM.sub("_", feature.lower()).strip("_")


FLOW_COLUMNS: tuple[str, ...] = tuple(column_name(f) for f in FLOW_FEATURES)
FEATURE_BY_COLUMN: dict[str, str] = {column_name(f): f for f in FLOW_FEATURES}
