-- Pearson correlation of every pair of the 15 widest-spread clean flow columns.
WITH
raw AS (
    SELECT * FROM flow_records
    UNION ALL BY NAME
    SELECT * FROM flows_legacy
),
parsed AS (
    SELECT source_file, line_no,
           NULLIF(regexp_replace(CAST(label AS VARCHAR), '^\s+|\s+$', '', 'g'), '') AS label,
           CASE WHEN regexp_full_match(trim(COLUMNS(* EXCLUDE (source_file, line_no, label))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(COLUMNS(* EXCLUDE (source_file, line_no, label))) AS DOUBLE))
                THEN TRY_CAST(trim(COLUMNS(* EXCLUDE (source_file, line_no, label))) AS DOUBLE) END
    FROM raw
),
complete AS (
    SELECT * FROM parsed
    WHERE label IS NOT NULL AND COLUMNS(* EXCLUDE (source_file, line_no, label)) IS NOT NULL
),
kept AS (
    SELECT min({'f': source_file, 'l': line_no}) AS first_row, label, COLUMNS(* EXCLUDE (source_file, line_no, label))
    FROM complete
    GROUP BY ALL
),
clean AS (
    SELECT first_row.f AS source_file, first_row.l AS line_no, label,
           CAST(COLUMNS(* EXCLUDE (first_row, label)) AS FLOAT)
    FROM kept
),
names(col, feature, position) AS (
    VALUES
        ('destination_port', 'Destination Port', 0),
        ('flow_duration', 'Flow Duration', 1),
        ('total_fwd_packets', 'Total Fwd Packets', 2),
        ('total_backward_packets', 'Total Backward Packets', 3),
        ('total_length_of_fwd_packets', 'Total Length of Fwd Packets', 4),
        ('total_length_of_bwd_packets', 'Total Length of Bwd Packets', 5),
        ('fwd_packet_length_max', 'Fwd Packet Length Max', 6),
        ('fwd_packet_length_min', 'Fwd Packet Length Min', 7),
        ('fwd_packet_length_mean', 'Fwd Packet Length Mean', 8),
        ('fwd_packet_length_std', 'Fwd Packet Length Std', 9),
        ('bwd_packet_length_max', 'Bwd Packet Length Max', 10),
        ('bwd_packet_length_min', 'Bwd Packet Length Min', 11),
        ('bwd_packet_length_mean', 'Bwd Packet Length Mean', 12),
        ('bwd_packet_length_std', 'Bwd Packet Length Std', 13),
        ('flow_bytes_s', 'Flow Bytes/s', 14),
        ('flow_packets_s', 'Flow Packets/s', 15),
        ('flow_iat_mean', 'Flow IAT Mean', 16),
        ('flow_iat_std', 'Flow IAT Std', 17),
        ('flow_iat_max', 'Flow IAT Max', 18),
        ('flow_iat_min', 'Flow IAT Min', 19),
        ('fwd_iat_total', 'Fwd IAT Total', 20),
        ('fwd_iat_mean', 'Fwd IAT Mean', 21),
        ('fwd_iat_std', 'Fwd IAT Std', 22),
        ('fwd_iat_max', 'Fwd IAT Max', 23),
        ('fwd_iat_min', 'Fwd IAT Min', 24),
        ('bwd_iat_total', 'Bwd IAT Total', 25),
        ('bwd_iat_mean', 'Bwd IAT Mean', 26),
        ('bwd_iat_std', 'Bwd IAT Std', 27),
        ('bwd_iat_max', 'Bwd IAT Max', 28),
        ('bwd_iat_min', 'Bwd IAT Min', 29),
        ('fwd_psh_flags', 'Fwd PSH Flags', 30),
        ('bwd_psh_flags', 'Bwd PSH Flags', 31),
        ('fwd_urg_flags', 'Fwd URG Flags', 32),
        ('bwd_urg_flags', 'Bwd URG Flags', 33),
        ('fwd_header_length', 'Fwd Header Length', 34),
        ('bwd_header_length', 'Bwd Header Length', 35),
        ('fwd_packets_s', 'Fwd Packets/s', 36),
        ('bwd_packets_s', 'Bwd Packets/s', 37),
        ('min_packet_length', 'Min Packet Length', 38),
        ('max_packet_length', 'Max Packet Length', 39),
        ('packet_length_mean', 'Packet Length Mean', 40),
        ('packet_length_std', 'Packet Length Std', 41),
        ('packet_length_variance', 'Packet Length Variance', 42),
        ('fin_flag_count', 'FIN Flag Count', 43),
        ('syn_flag_count', 'SYN Flag Count', 44),
        ('rst_flag_count', 'RST Flag Count', 45),
        ('psh_flag_count', 'PSH Flag Count', 46),
        ('ack_flag_count', 'ACK Flag Count', 47),
        ('urg_flag_count', 'URG Flag Count', 48),
        ('cwe_flag_count', 'CWE Flag Count', 49),
        ('ece_flag_count', 'ECE Flag Count', 50),
        ('down_up_ratio', 'Down/Up Ratio', 51),
        ('average_packet_size', 'Average Packet Size', 52),
        ('avg_fwd_segment_size', 'Avg Fwd Segment Size', 53),
        ('avg_bwd_segment_size', 'Avg Bwd Segment Size', 54),
        ('fwd_header_length_1', 'Fwd Header Length.1', 55),
        ('fwd_avg_bytes_bulk', 'Fwd Avg Bytes/Bulk', 56),
        ('fwd_avg_packets_bulk', 'Fwd Avg Packets/Bulk', 57),
        ('fwd_avg_bulk_rate', 'Fwd Avg Bulk Rate', 58),
        ('bwd_avg_bytes_bulk', 'Bwd Avg Bytes/Bulk', 59),
        ('bwd_avg_packets_bulk', 'Bwd Avg Packets/Bulk', 60),
        ('bwd_avg_bulk_rate', 'Bwd Avg Bulk Rate', 61),
        ('subflow_fwd_packets', 'Subflow Fwd Packets', 62),
        ('subflow_fwd_bytes', 'Subflow Fwd Bytes', 63),
        ('subflow_bwd_packets', 'Subflow Bwd Packets', 64),
        ('subflow_bwd_bytes', 'Subflow Bwd Bytes', 65),
        ('init_win_bytes_forward', 'Init_Win_bytes_forward', 66),
        ('init_win_bytes_backward', 'Init_Win_bytes_backward', 67),
        ('act_data_pkt_fwd', 'act_data_pkt_fwd', 68),
        ('min_seg_size_forward', 'min_seg_size_forward', 69),
        ('active_mean', 'Active Mean', 70),
        ('active_std', 'Active Std', 71),
        ('active_max', 'Active Max', 72),
        ('active_min', 'Active Min', 73),
        ('idle_mean', 'Idle Mean', 74),
        ('idle_std', 'Idle Std', 75),
        ('idle_max', 'Idle Max', 76),
        ('idle_min', 'Idle Min', 77)
),
flow_long AS (
    UNPIVOT clean ON COLUMNS(* EXCLUDE (source_file, line_no, label)) INTO NAME col VALUE x
),
named_long AS (
    SELECT l.source_file, l.line_no, l.label, n.feature, n.position, CAST(l.x AS DOUBLE) AS x
    FROM flow_long l JOIN names n USING (col)
),
spread AS (SELECT feature, stddev_samp(x) AS std FROM named_long GROUP BY feature),
top15 AS (SELECT feature FROM spread WHERE std IS NOT NULL ORDER BY std DESC, feature LIMIT 15),
chosen AS (SELECT l.* FROM named_long l JOIN top15 USING (feature)),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x AS xa, b.x AS xb
    FROM chosen a JOIN chosen b ON a.source_file = b.source_file AND a.line_no = b.line_no
)
SELECT feature_a, feature_b,
       CASE WHEN min(xa) = max(xa) OR min(xb) = max(xb) THEN NULL
            WHEN feature_a = feature_b THEN 1.0
            ELSE covar_samp(xa, xb) / (stddev_samp(xa) * stddev_samp(xb)) END AS correlation
FROM pairs GROUP BY feature_a, feature_b
