"""Column names shared by every stage.

The five model sensors, in model order, as they appear in the readings
tables (lower case) and on the wire and in the prediction log (upper case).
"""

SENSORS = ("p_tpt", "t_tpt", "p_mon_ckp", "t_jus_ckp", "p_jus_ckgl")
WIRE_SENSORS = ("P-TPT", "T-TPT", "P-MON-CKP", "T-JUS-CKP", "P-JUS-CKGL")
WIRE_NAME = dict(zip(SENSORS, WIRE_SENSORS))

CLASS_TEXT = "classe"          # class code as the labelled file holds it
LABEL = "label"                # integer class used for training
TRUE_CLASS = "classe_real"     # true class carried in each message
SEND_TIME = "timestamp_envio"  # send time text, yyyy-MM-dd HH:mm:ss
SENT_AT = "sent_at"            # send time parsed to TIMESTAMP_NTZ
PREDICTION = "prediction"
BATCH_ID = "batch_id"

TOPIC = "telemetry.raw"

# Header names a prediction-log part file may hold, in the order the scorer writes them.
LOG_COLUMNS = (SEND_TIME, *WIRE_SENSORS, PREDICTION, TRUE_CLASS)

SEND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
