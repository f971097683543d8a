"""Column names and types shared by all jobs."""

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"

POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"
POSITION_FIELDS = ("partition_id", "msg_offset")
MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, broker_time timestamp_ntz, value binary"

RIDE_SCHEMA = "ride_id string, driver_id bigint, client_id bigint, status string, fare_amount float, event_timestamp string"
RIDE_FIELDS = (
    "ride_id",
    "driver_id",
    "client_id",
    "status",
    "fare_amount",
    "event_timestamp",
)

# Fares are 64-bit doubles on the topic; the ride table narrows them to 32-bit floats.
PUBLISHED_RIDE_SCHEMA = RIDE_SCHEMA.replace("fare_amount float", "fare_amount double")

ARCHIVE_OBJECT_SCHEMA = "object_name string, written_at timestamp_ntz, body string"

REVENUE_SCHEMA = (
    "driver_id bigint, total_rides int, total_revenue decimal(18,2), calc_date date"
)
REVENUE_FIELDS = ("driver_id", "total_rides", "total_revenue", "calc_date")
REVENUE_KEY = ("driver_id", "calc_date")
REVENUE_UPDATE_SCHEMA = f"batch_id bigint, {REVENUE_SCHEMA}"

# Ride statuses, in lifecycle order.
REQUESTED = "requested"
EN_ROUTE = "en_route"
COMPLETED = "completed"
CANCELLED = "cancelled"
STATUSES = (REQUESTED, EN_ROUTE, COMPLETED, CANCELLED)
