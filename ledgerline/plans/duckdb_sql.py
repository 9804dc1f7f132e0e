"""The reports stated as DuckDB SQL over the input tables, to test the Spark reports against.

Each constant is one complete statement over views named like the tables
(``transfer_messages``, ``payment_messages``, ``dwh_transfers``, ``dwh_topic_transfers``,
``payment_channels``).  Timestamps come out as UTC wall-clock ``TIMESTAMP``
values.  The SQL restates the decoding rules independently of the Spark code:
DuckDB's JSON functions, regular expressions and casts.
"""

from __future__ import annotations

_AMOUNT = r"[ \t\n\r\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*"
_STRICT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_LENIENT = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
)


def _payload_state(table: str) -> str:
    return f"""
  raw AS (
    SELECT partition, "offset", value, timestamp AS append_time,
           CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
    FROM {table}
  ),
  parsed AS (
    SELECT *,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'missing_payload'
                WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN 'object'
                ELSE 'malformed_payload' END AS state
    FROM raw
  )"""


def _text(path: str) -> str:
    return f"CASE WHEN state = 'object' THEN json_extract_string(txt, '{path}') END"


def _amount(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_AMOUNT}') THEN try_cast(trim({col}, ' \t\n\r\f') AS DOUBLE) END"


def _strict_time(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_STRICT}') THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') END"


def _lenient_time(col: str) -> str:
    def part(group: int) -> str:
        return f"regexp_extract({col}, '^{_LENIENT}$', {group})"

    iso = (
        f"{part(1)} || 'T' || coalesce(nullif({part(2)}, ''), '00:00')"
        f" || coalesce(nullif({part(3)}, ''), ':00') || coalesce(nullif({part(4)}, ''), 'Z')"
    )
    return (
        f"CASE WHEN regexp_full_match({col}, '{_LENIENT}') "
        f"THEN try_cast({iso} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


DECODED_TRANSFERS_CTE = f"""WITH {_payload_state('transfer_messages')},
  fields AS (
    SELECT partition, "offset", value, append_time, state,
           {_text('$.pid')} AS pid, {_text('$.timestamp')} AS ts_text, {_text('$.ptype')} AS ptype,
           {_text('$.account.oid')} AS sender_oid, {_text('$.account.name')} AS sender_name,
           {_text('$.account.iban')} AS sender_iban, {_text('$.info.name')} AS receiver_name,
           {_text('$.info.iban')} AS receiver_iban, {_text('$.info.bank')} AS receiver_bank,
           {_text('$.balance')} AS balance, {_text('$.btype')} AS btype
    FROM parsed
  ),
  transfers AS (
    SELECT *, {_strict_time('ts_text')} AS event_time, {_amount('balance')} AS amount FROM fields
  )"""

DECODED_PAYMENTS_CTE = f"""WITH {_payload_state('payment_messages')},
  fields AS (
    SELECT partition, "offset", value, append_time, state,
           {_text('$.pid')} AS pid, {_text('$.timestamp')} AS ts_text, {_text('$.oid')} AS oid,
           {_text('$.name')} AS name, {_text('$.balance')} AS balance, {_text('$.btype')} AS btype,
           CASE WHEN state = 'object' AND json_type(txt, '$.ptype') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(txt, '$.ptype') AS INTEGER) END AS ptype
    FROM parsed
  ),
  payments AS (
    SELECT *, {_lenient_time('ts_text')} AS event_time, {_amount('balance')} AS amount FROM fields
  )"""

_USAGE = """usage AS (
    SELECT oid, name,
           count(*) FILTER (WHERE ptype = 1000) AS chip,
           count(*) FILTER (WHERE ptype = 1001) AS qr,
           count(*) FILTER (WHERE ptype = 2000) AS mail_order,
           count(*) FILTER (WHERE ptype = 2001) AS virtual_card
    FROM payments GROUP BY oid, name
  )"""

_TRANSFER_COLUMNS = (
    'partition, "offset", pid, event_time, ptype, sender_oid, sender_name, sender_iban, '
    "receiver_name, receiver_iban, receiver_bank, balance, btype, amount"
)
_PAYMENT_COLUMNS = 'partition, "offset", pid, event_time, oid, name, balance, btype, ptype, amount'
_WAREHOUSE_COLUMNS = (
    "pid, timestamp, ptype, sender_oid, sender_name, sender_iban, receiver_name, receiver_iban, "
    "receiver_bank, balance, btype"
)

DECODED_TRANSFERS = f"{DECODED_TRANSFERS_CTE}\nSELECT {_TRANSFER_COLUMNS} FROM transfers"

DECODED_PAYMENTS = f"{DECODED_PAYMENTS_CTE}\nSELECT {_PAYMENT_COLUMNS} FROM payments"

FLATTENED_TRANSFERS = f"""{DECODED_TRANSFERS_CTE}
SELECT partition, "offset", pid, ts_text AS timestamp, ptype, sender_oid, sender_name, sender_iban,
       receiver_name, receiver_iban, receiver_bank, balance, btype
FROM transfers WHERE state = 'object'"""

BANK_VOLUME = f"""{DECODED_TRANSFERS_CTE}
SELECT receiver_bank AS bank, sum(amount) AS total_volume
FROM transfers GROUP BY receiver_bank
ORDER BY total_volume DESC NULLS LAST, bank NULLS LAST"""

BANK_TOTALS = f"""{DECODED_TRANSFERS_CTE}
SELECT receiver_bank AS bank, sum(amount) AS total_volume, count(pid) AS txn_count
FROM transfers GROUP BY receiver_bank
ORDER BY total_volume DESC NULLS LAST, bank NULLS LAST"""

TOP_BANKS = f"""{DECODED_TRANSFERS_CTE},
  volumes AS (SELECT receiver_bank AS bank, sum(amount) AS total_volume FROM transfers GROUP BY receiver_bank)
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC NULLS LAST, bank NULLS LAST) AS INTEGER) AS rank,
       bank, total_volume
FROM volumes ORDER BY rank LIMIT 3"""

BANK_VOLUME_BY_TRANSFER_TYPE = f"""{DECODED_TRANSFERS_CTE}
SELECT receiver_bank AS bank, ptype, sum(amount) AS total_volume, count(pid) AS txn_count
FROM transfers GROUP BY receiver_bank, ptype"""

TRANSFERS_IN_MARCH_FIRST_WEEK = f"""{DECODED_TRANSFERS_CTE}
SELECT partition, "offset", pid, event_time, receiver_bank, amount
FROM transfers WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-03-09'"""

LAST_WEEK_BEFORE_JUNE_18 = f"""{DECODED_TRANSFERS_CTE}
SELECT sum(amount) AS total_volume, count(pid) AS txn_count
FROM transfers WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-06-09' AND DATE '2025-06-15'"""

PREVIOUS_WEEK_BOUNDS = f"""{DECODED_TRANSFERS_CTE},
  days AS (SELECT DISTINCT CAST(event_time AS DATE) AS as_of FROM transfers WHERE event_time IS NOT NULL)
SELECT as_of,
       CAST(as_of - (isodow(as_of) - 1 + 7) * INTERVAL 1 DAY AS DATE) AS week_start,
       CAST(as_of - (isodow(as_of) - 1 + 1) * INTERVAL 1 DAY AS DATE) AS week_end
FROM days"""

WEEKLY_STATS_FOR_MARCH = f"""{DECODED_TRANSFERS_CTE}
SELECT CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start,
       sum(amount) AS total_volume, count(pid) AS txn_count
FROM transfers
WHERE CAST(event_time AS DATE) >= DATE '2025-03-01' AND CAST(event_time AS DATE) < DATE '2025-04-01'
GROUP BY 1 ORDER BY 1"""

TRANSFER_INPUT_COUNTS = f"""{DECODED_TRANSFERS_CTE}
SELECT count(*) AS messages,
       count(*) FILTER (WHERE state = 'missing_payload') AS missing_payload,
       count(*) FILTER (WHERE state = 'malformed_payload') AS malformed_payload,
       count(*) FILTER (WHERE state = 'object') AS decoded,
       count(*) FILTER (WHERE state = 'object' AND pid IS NULL) AS null_pid,
       count(*) FILTER (WHERE state = 'object' AND event_time IS NULL) AS null_event_time,
       count(*) FILTER (WHERE state = 'object' AND amount IS NULL) AS null_amount
FROM transfers"""

PAYMENT_INPUT_COUNTS = f"""{DECODED_PAYMENTS_CTE}
SELECT count(*) AS messages,
       count(*) FILTER (WHERE state = 'missing_payload') AS missing_payload,
       count(*) FILTER (WHERE state = 'malformed_payload') AS malformed_payload,
       count(*) FILTER (WHERE state = 'object') AS decoded,
       count(*) FILTER (WHERE state = 'object' AND pid IS NULL) AS null_pid,
       count(*) FILTER (WHERE state = 'object' AND event_time IS NULL) AS null_event_time,
       count(*) FILTER (WHERE state = 'object' AND amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE state = 'object' AND ptype IS NULL) AS null_ptype
FROM payments"""

TRANSFER_REJECTS = f"""{DECODED_TRANSFERS_CTE},
  checked AS (
    SELECT partition, "offset", value,
           CASE WHEN state <> 'object' THEN state
                WHEN pid IS NULL THEN 'no_pid'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN amount IS NULL THEN 'bad_amount'
                WHEN receiver_bank IS NULL THEN 'no_bank' END AS reason
    FROM transfers
  )
SELECT partition, "offset", reason, value AS raw_value FROM checked WHERE reason IS NOT NULL"""

PAYMENT_REJECTS = f"""{DECODED_PAYMENTS_CTE},
  checked AS (
    SELECT partition, "offset", value,
           CASE WHEN state <> 'object' THEN state
                WHEN oid IS NULL THEN 'no_customer'
                WHEN ptype IS NULL OR ptype NOT IN (SELECT code FROM payment_channels) THEN 'bad_channel'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN amount IS NULL THEN 'bad_amount' END AS reason
    FROM payments
  )
SELECT partition, "offset", reason, value AS raw_value FROM checked WHERE reason IS NOT NULL"""

REPEATED_TRANSFER_MESSAGES = f"""{DECODED_TRANSFERS_CTE},
  groups AS (
    SELECT value, count(*) AS copies,
           arg_min(partition, (append_time, partition, "offset")) AS first_partition,
           arg_min("offset", (append_time, partition, "offset")) AS first_offset,
           any_value(pid) AS pid
    FROM transfers WHERE value IS NOT NULL AND octet_length(value) > 0
    GROUP BY value HAVING count(*) >= 2
  )
SELECT value, pid, copies, first_partition, first_offset FROM groups"""

TRANSFERS_FROM_JULY = f"""{DECODED_TRANSFERS_CTE},
  starts AS (
    SELECT partition, min("offset") AS start FROM transfer_messages
    WHERE timestamp >= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY partition
  )
SELECT t.partition, t."offset", pid, event_time, receiver_bank, amount
FROM transfers t JOIN starts s ON t.partition = s.partition AND t."offset" >= s.start"""

PAYMENTS_FROM_JULY = f"""{DECODED_PAYMENTS_CTE},
  starts AS (
    SELECT partition, min("offset") AS start FROM payment_messages
    WHERE timestamp >= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY partition
  )
SELECT p.partition, p."offset", pid, event_time, oid, name, balance, btype, ptype, amount
FROM payments p JOIN starts s ON p.partition = s.partition AND p."offset" >= s.start"""

CHANNEL_USAGE = f"""{DECODED_PAYMENTS_CTE},
  {_USAGE}
SELECT * FROM usage"""

CHANNEL_USAGE_KNOWN_CUSTOMERS = CHANNEL_USAGE.replace(
    "FROM payments GROUP BY oid, name", "FROM payments WHERE oid IS NOT NULL GROUP BY oid, name"
)

CHANNEL_MEANS = f"""{DECODED_PAYMENTS_CTE},
  {_USAGE}
SELECT avg(chip) AS mean_chip, avg(mail_order) AS mean_mail_order FROM usage"""

QR_CANDIDATES_ABOVE_FIVE = f"""{DECODED_PAYMENTS_CTE},
  {_USAGE}
SELECT * FROM usage WHERE chip > 5 AND qr = 0"""

VIRTUAL_CARD_CANDIDATES_ABOVE_FIVE = f"""{DECODED_PAYMENTS_CTE},
  {_USAGE}
SELECT * FROM usage WHERE mail_order > 5 AND virtual_card = 0"""

QR_AUDIENCE = f"""{DECODED_PAYMENTS_CTE},
  {_USAGE}
SELECT * FROM usage WHERE chip > (SELECT avg(chip) FROM usage) AND qr = 0"""

VIRTUAL_CARD_AUDIENCE = f"""{DECODED_PAYMENTS_CTE},
  {_USAGE}
SELECT * FROM usage WHERE mail_order > (SELECT avg(mail_order) FROM usage) AND virtual_card = 0"""

FLAGGED_USAGE = f"""{DECODED_PAYMENTS_CTE},
  {_USAGE}
SELECT *,
       chip > (SELECT avg(chip) FROM usage) AND qr = 0 AS in_qr_audience,
       mail_order > (SELECT avg(mail_order) FROM usage) AND virtual_card = 0 AS in_virtual_card_audience
FROM usage"""

CUSTOMER_CHANNEL_MIX = f"""WITH flagged AS ({FLAGGED_USAGE}),
  shares AS (
    SELECT *, chip + qr + mail_order + virtual_card AS payments FROM flagged
  )
SELECT oid, name, payments,
       chip / nullif(payments, 0) AS chip_share, qr / nullif(payments, 0) AS qr_share,
       mail_order / nullif(payments, 0) AS mail_order_share, virtual_card / nullif(payments, 0) AS virtual_card_share,
       CASE WHEN in_qr_audience THEN rank() OVER (PARTITION BY in_qr_audience ORDER BY chip / payments DESC) END AS qr_rank,
       CASE WHEN in_virtual_card_audience
            THEN rank() OVER (PARTITION BY in_virtual_card_audience ORDER BY mail_order / payments DESC) END AS virtual_card_rank
FROM shares"""

SUCCESSOR_AUDIENCES = f"""{DECODED_PAYMENTS_CTE},
  counts AS (SELECT oid, name, ptype AS code, count(*) AS uses FROM payments GROUP BY oid, name, ptype),
  customers AS (SELECT count(*) AS n FROM (SELECT DISTINCT oid, name FROM counts)),
  rules AS (
    SELECT c.code, c.channel, s.channel AS successor, c.successor_code,
           coalesce((SELECT sum(uses) FROM counts WHERE counts.code = c.code), 0) / (SELECT n FROM customers) AS mean
    FROM payment_channels c JOIN payment_channels s ON c.successor_code = s.code
  )
SELECT r.channel, r.successor, k.oid, k.name, k.uses
FROM counts k JOIN rules r ON k.code = r.code
WHERE k.uses > r.mean
  AND NOT EXISTS (
    SELECT 1 FROM counts u
    WHERE u.oid IS NOT DISTINCT FROM k.oid AND u.name IS NOT DISTINCT FROM k.name AND u.code = r.successor_code
  )"""

PAYMENT_VOLUME_BY_CHANNEL_CURRENCY = f"""{DECODED_PAYMENTS_CTE},
  grouped AS (SELECT ptype, btype, count(*) AS payments, sum(amount) AS total_amount FROM payments GROUP BY ptype, btype)
SELECT g.ptype, c.channel, g.btype, g.payments, g.total_amount
FROM grouped g LEFT JOIN payment_channels c ON g.ptype = c.code"""

NORMALIZED_WAREHOUSE = f"""SELECT pid, {_strict_time('timestamp')} AS timestamp, ptype, sender_oid, sender_name,
       sender_iban, receiver_name, receiver_iban, receiver_bank, {_amount('balance')} AS balance, btype
FROM dwh_transfers"""

WAREHOUSE_DUPLICATE_ROWS = f"""SELECT {_WAREHOUSE_COLUMNS}, count(*) AS copies
FROM dwh_transfers GROUP BY ALL HAVING count(*) >= 2"""

WAREHOUSE_BANK_VOLUME = f"""WITH normalized AS ({NORMALIZED_WAREHOUSE})
SELECT receiver_bank AS bank, sum(balance) AS total_volume, count(pid) AS txn_count
FROM normalized GROUP BY receiver_bank ORDER BY total_volume DESC NULLS LAST"""

WAREHOUSE_LAST_WEEK_BEFORE_JUNE_18 = f"""WITH normalized AS ({NORMALIZED_WAREHOUSE})
SELECT sum(balance) AS total_volume, count(pid) AS txn_count
FROM normalized WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-06-09' AND DATE '2025-06-15'"""

INPUT_TABLES = ("transfer_messages", "payment_messages", "dwh_transfers", "dwh_topic_transfers", "payment_channels")

DECODED_TRANSFER_OBJECTS = f"""{DECODED_TRANSFERS_CTE}
SELECT pid, event_time, ptype, sender_oid, sender_name, sender_iban, receiver_name, receiver_iban,
       receiver_bank, balance, btype, amount
FROM transfers WHERE state = 'object'"""

DECODED_PAYMENT_OBJECTS = f"""{DECODED_PAYMENTS_CTE}
SELECT pid, event_time, oid, name, balance, btype, ptype, amount FROM payments WHERE state = 'object'"""

KEYED_BANK_TOTALS = f"""{DECODED_TRANSFERS_CTE}
SELECT receiver_bank AS _id, receiver_bank AS bank, sum(amount) AS total_volume, count(pid) AS txn_count
FROM transfers GROUP BY receiver_bank"""

BANK_TOTALS_FROM_JULY = f"""{DECODED_TRANSFERS_CTE},
  starts AS (
    SELECT partition, min("offset") AS start FROM transfer_messages
    WHERE timestamp >= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY partition
  )
SELECT receiver_bank AS bank, sum(amount) AS total_volume, count(pid) AS txn_count
FROM transfers t JOIN starts s ON t.partition = s.partition AND t."offset" >= s.start
GROUP BY receiver_bank"""

WEEKLY_BANK_TOTALS = f"""{DECODED_TRANSFERS_CTE}
SELECT CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start, receiver_bank AS bank,
       sum(amount) AS total_volume, count(pid) AS txn_count
FROM transfers WHERE event_time IS NOT NULL GROUP BY 1, 2"""

DECODED_TRANSFERS_WITH_OBJECT_PAYLOAD = f"""{DECODED_TRANSFERS_CTE}
SELECT {_TRANSFER_COLUMNS} FROM transfers WHERE state = 'object'"""

DECODED_PAYMENTS_WITH_OBJECT_PAYLOAD = f"""{DECODED_PAYMENTS_CTE}
SELECT {_PAYMENT_COLUMNS} FROM payments WHERE state = 'object'"""

TOP_SENDERS_PER_BANK = f"""{DECODED_TRANSFERS_CTE},
  per_sender AS (
    SELECT receiver_bank AS bank, sender_oid, sum(amount) AS volume, count(*) AS transfers
    FROM transfers GROUP BY receiver_bank, sender_oid
  ),
  totals AS (SELECT bank, sum(volume) AS bank_volume, sum(transfers) AS bank_transfers FROM per_sender GROUP BY bank),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bank ORDER BY volume DESC, sender_oid) AS rank
    FROM per_sender WHERE sender_oid IS NOT NULL AND volume IS NOT NULL
  )
SELECT r.bank, CAST(r.rank AS INTEGER) AS rank, r.sender_oid, r.volume, r.transfers,
       r.volume / t.bank_volume AS share, r.transfers / t.bank_transfers AS share_of_transfers
FROM ranked r JOIN totals t ON r.bank IS NOT DISTINCT FROM t.bank
WHERE r.rank <= 3"""

TRANSFER_ARRIVAL_DELAY = f"""{DECODED_TRANSFERS_CTE},
  delays AS (
    SELECT floor(epoch_us(append_time) / 1000000) - floor(epoch_us(event_time) / 1000000) AS d
    FROM transfers WHERE event_time IS NOT NULL
  ),
  buckets AS (
    SELECT CASE WHEN d < 0 THEN 0 WHEN d < 60 THEN 1 WHEN d < 3600 THEN 2 WHEN d < 86400 THEN 3
                WHEN d < 259200 THEN 4 WHEN d < 604800 THEN 5 ELSE 6 END AS o,
           count(*) AS messages
    FROM delays GROUP BY 1
  )
SELECT CASE o WHEN 0 THEN 'ahead_of_event' WHEN 1 THEN 'under_1_minute' WHEN 2 THEN 'under_1_hour'
              WHEN 3 THEN 'under_1_day' WHEN 4 THEN 'under_3_days' WHEN 5 THEN 'under_7_days'
              ELSE 'over_7_days' END AS delay,
       CAST(CASE o WHEN 0 THEN 0 WHEN 1 THEN 60 WHEN 2 THEN 3600 WHEN 3 THEN 86400 WHEN 4 THEN 259200
                   WHEN 5 THEN 604800 END AS BIGINT) AS upper_bound_seconds,
       messages,
       sum(messages) OVER (ORDER BY o) / sum(messages) OVER () AS share_within
FROM buckets ORDER BY o"""

CARD_PROSPECTS = f"""{DECODED_TRANSFERS_CTE},
  senders AS (
    SELECT sender_oid AS oid, count(*) AS transfers, sum(amount) AS total_volume
    FROM transfers WHERE sender_oid IS NOT NULL GROUP BY sender_oid
  ),
  payloads AS (
    SELECT CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
    FROM payment_messages
  ),
  holders AS (
    SELECT DISTINCT oid FROM (
      SELECT CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                  THEN json_extract_string(txt, '$.oid') END AS oid
      FROM payloads
    ) WHERE oid IS NOT NULL
  )
SELECT s.oid, s.transfers, s.total_volume
FROM senders s WHERE NOT EXISTS (SELECT 1 FROM holders h WHERE h.oid = s.oid)"""

MONTHLY_CHANNEL_USAGE = f"""{DECODED_PAYMENTS_CTE},
  monthly AS (
    SELECT CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE) AS month, ptype,
           count(*) AS payments, count(DISTINCT oid) AS customers
    FROM payments WHERE event_time IS NOT NULL GROUP BY 1, 2
  )
SELECT m.month, m.ptype, c.channel, m.payments, m.customers
FROM monthly m LEFT JOIN payment_channels c ON m.ptype = c.code"""

CAMPAIGN_FOLLOW_UP_FROM_JULY = f"""{DECODED_PAYMENTS_CTE},
  usage AS (
    SELECT oid, name, count(*) FILTER (WHERE ptype = 1000) AS chip, count(*) FILTER (WHERE ptype = 1001) AS qr,
           count(*) FILTER (WHERE ptype = 2000) AS mail_order, count(*) FILTER (WHERE ptype = 2001) AS virtual_card
    FROM payments WHERE event_time < TIMESTAMP '2025-07-01' GROUP BY oid, name
  ),
  later AS (SELECT oid, name, ptype FROM payments WHERE event_time >= TIMESTAMP '2025-07-01'),
  candidates AS (
    SELECT 'qr' AS campaign, 1001 AS code, chip > (SELECT avg(chip) FROM usage) AS in_audience, oid, name
    FROM usage WHERE qr = 0
    UNION ALL
    SELECT 'virtual_card', 2001, mail_order > (SELECT avg(mail_order) FROM usage), oid, name
    FROM usage WHERE virtual_card = 0
  ),
  followed AS (
    SELECT *, EXISTS (SELECT 1 FROM later l WHERE l.oid IS NOT DISTINCT FROM c.oid AND l.name IS NOT DISTINCT FROM c.name) AS is_active,
           EXISTS (SELECT 1 FROM later l WHERE l.oid IS NOT DISTINCT FROM c.oid AND l.name IS NOT DISTINCT FROM c.name
                   AND l.ptype = c.code) AS is_adopter
    FROM candidates c
  )
SELECT g.campaign, g.in_audience, count(f.campaign) AS customers, count(*) FILTER (WHERE is_active) AS active,
       count(*) FILTER (WHERE is_adopter) AS adopters,
       count(*) FILTER (WHERE is_adopter) / nullif(count(f.campaign), 0) AS adoption_rate
FROM (VALUES ('qr', true), ('qr', false), ('virtual_card', true), ('virtual_card', false)) g(campaign, in_audience)
LEFT JOIN followed f ON f.campaign = g.campaign AND f.in_audience = g.in_audience
GROUP BY g.campaign, g.in_audience"""

CUSTOMER_PROFILES = f"""{DECODED_TRANSFERS_CTE},
  {DECODED_PAYMENTS_CTE.removeprefix('WITH').replace('raw', 'p_raw').replace('parsed', 'p_parsed').replace('fields', 'p_fields')},
  owners AS (
    SELECT DISTINCT sender_oid AS oid, replace(sender_iban, ' ', '') AS iban
    FROM transfers WHERE sender_oid IS NOT NULL AND sender_iban IS NOT NULL
  ),
  sent AS (
    SELECT sender_oid AS oid, count(*) AS n, sum(amount) AS volume, max(event_time) AS last FROM transfers GROUP BY ALL
  ),
  received AS (
    SELECT oid, count(*) AS n, sum(amount) AS volume
    FROM owners JOIN transfers ON replace(receiver_iban, ' ', '') = iban GROUP BY oid
  ),
  paid AS (SELECT oid, count(*) AS n, max(event_time) AS last FROM payments GROUP BY oid),
  ids AS (SELECT oid FROM sent UNION SELECT oid FROM paid)
SELECT ids.oid, (SELECT count(*) FROM owners WHERE owners.oid = ids.oid) AS accounts, coalesce(sent.n, 0) AS sent_count,
       sent.volume AS sent_volume, coalesce(received.n, 0) AS received_count, received.volume AS received_volume,
       coalesce(paid.n, 0) AS card_payments, greatest(sent.last, paid.last) AS last_active
FROM ids LEFT JOIN sent USING (oid) LEFT JOIN received USING (oid) LEFT JOIN paid USING (oid)
WHERE ids.oid IS NOT NULL"""

_DELIVERED_ONCE = "(SELECT DISTINCT ON (value) * FROM transfers)"


def _bank_code(iban: str) -> str:
    plain = f"replace({iban}, ' ', '')"
    return f"CASE WHEN regexp_full_match({plain}, 'TR[0-9]{{24}}') THEN substr({plain}, 5, 5) END"


INTERBANK_SETTLEMENT = f"""{DECODED_TRANSFERS_CTE},
  between_banks AS (
    SELECT CAST(event_time AS DATE) AS settlement_date, amount, {_bank_code('sender_iban')} AS payer,
           {_bank_code('receiver_iban')} AS payee
    FROM {_DELIVERED_ONCE} WHERE event_time IS NOT NULL AND amount IS NOT NULL
  ),
  legs AS (
    SELECT settlement_date, payer AS bank_code, amount AS paid, 0 AS received FROM between_banks WHERE payer <> payee
    UNION ALL
    SELECT settlement_date, payee, 0, amount FROM between_banks WHERE payer <> payee
  )
SELECT settlement_date, bank_code, sum(paid) AS paid, sum(received) AS received, sum(received) - sum(paid) AS net
FROM legs GROUP BY ALL"""

UNUSUAL_SENDER_DAYS = f"""{DECODED_TRANSFERS_CTE},
  daily AS (
    SELECT sender_oid, CAST(event_time AS DATE) AS day, count(*) AS txn_count, sum(amount) AS volume
    FROM {_DELIVERED_ONCE}
    WHERE sender_oid IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
  ),
  usual AS (
    SELECT sender_oid, avg(volume) AS usual_volume, stddev_pop(volume) AS spread FROM daily
    GROUP BY sender_oid HAVING min(volume) < max(volume)
  )
SELECT sender_oid, day, txn_count, volume, usual_volume, spread FROM daily JOIN usual USING (sender_oid)
WHERE volume > usual_volume + 3 * spread"""

WAREHOUSE_TOPIC_RECONCILIATION = f"""{DECODED_TRANSFERS_CTE},
  topic AS (
    SELECT pid, coalesce(list_sort(list(DISTINCT amount)), []) AS amounts, coalesce(list_sort(list(DISTINCT receiver_bank)), []) AS banks
    FROM transfers WHERE pid IS NOT NULL GROUP BY pid
  ),
  loaded AS (SELECT pid, {_amount('balance')} AS amount, receiver_bank FROM dwh_topic_transfers WHERE pid IS NOT NULL),
  warehouse AS (
    SELECT pid, list_sort(list_filter(list(DISTINCT amount), lambda x: x IS NOT NULL)) AS amounts,
           list_sort(list_filter(list(DISTINCT receiver_bank), lambda x: x IS NOT NULL)) AS banks
    FROM loaded GROUP BY pid
  ),
  both_sides AS (
    SELECT pid, t.pid IS NOT NULL AS has_topic, w.pid IS NOT NULL AS has_table,
           list_filter(t.amounts, lambda x: x IS NOT NULL) AS topic_amounts, w.amounts AS warehouse_amounts,
           list_filter(t.banks, lambda x: x IS NOT NULL) AS topic_banks, w.banks AS warehouse_banks
    FROM topic t FULL JOIN warehouse w USING (pid)
  )
SELECT pid, CASE WHEN NOT has_table THEN 'not_in_warehouse' WHEN NOT has_topic THEN 'not_in_topic'
                 WHEN topic_amounts = warehouse_amounts THEN 'bank_differs'
                 WHEN topic_banks = warehouse_banks THEN 'amount_differs' ELSE 'both_differ' END AS finding,
       topic_amounts, warehouse_amounts, topic_banks, warehouse_banks
FROM both_sides
WHERE NOT has_table OR NOT has_topic OR topic_amounts <> warehouse_amounts OR topic_banks <> warehouse_banks"""

WAREHOUSE_UPDATED_FROM_TOPIC = f"""{DECODED_TRANSFERS_CTE},
  newest AS (
    SELECT DISTINCT ON (pid) pid, ts_text AS timestamp, ptype, sender_oid, sender_name, sender_iban, receiver_name,
           receiver_iban, receiver_bank, balance, btype
    FROM transfers WHERE pid IS NOT NULL ORDER BY pid, append_time DESC, partition DESC, "offset" DESC
  )
SELECT {_WAREHOUSE_COLUMNS} FROM newest
UNION ALL
SELECT {_WAREHOUSE_COLUMNS} FROM dwh_topic_transfers WHERE pid IS NULL OR pid NOT IN (SELECT pid FROM newest)"""
