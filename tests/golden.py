"""A dozen hand-made request rows around the evaluation moment 2024-01-02 12:00.

Rows 1/2, 5/6 and 8/9 straddle the 24-hour, 1-hour and 15-minute look-back
boundaries; row 11 is exactly at the moment and row 12 after it. Row 4 has a
3xx-like status 399 and no address; row 11 has status 499 without a phrase.
Identifiers and addresses are made up for the tests.
"""

AS_OF = "2024-01-02 12:00:00"

DDL = (
    "log_id long, timestamp string, endpoint string, method string, status_code int, "
    "response_time_ms int, error_type string, user_id string, ip_address string"
)

ROWS = [
    (1, "2024-01-01 11:59:59", "/a", "GET", 400, 100, "Bad Request", "00123456", "192.0.2.1"),
    (2, "2024-01-01 12:00:00", "/a", "GET", 404, 200, "Not Found", "1234e567", "192.0.2.2"),
    (3, "2024-01-01 23:59:59", "/c", "GET", 200, 10, None, None, "192.0.2.3"),
    (4, "2024-01-02 00:00:00", "/c", "GET", 399, 15, None, "aa000004", None),
    (5, "2024-01-02 10:59:59", "/b", "POST", 500, 900, "Internal Server Error", "aa000005", "192.0.2.5"),
    (6, "2024-01-02 11:00:00", "/a", "GET", 200, 300, None, "aa000006", "192.0.2.6"),
    (7, "2024-01-02 11:30:00", "/a", "GET", 404, 2000, "Not Found", "aa000007", "192.0.2.7"),
    (8, "2024-01-02 11:44:59", "/b", "POST", 500, 900, "Internal Server Error", "aa000008", "192.0.2.8"),
    (9, "2024-01-02 11:45:00", "/b", "POST", 503, 900, "Service Unavailable", "aa000009", "192.0.2.9"),
    (10, "2024-01-02 11:50:00", "/b", "PUT", 201, 900, None, "aa000010", "192.0.2.10"),
    (11, "2024-01-02 12:00:00", "/b", "DELETE", 499, 50, None, "aa000011", "192.0.2.11"),
    (12, "2024-01-02 12:30:00", "/b", "POST", 500, 1500, "Internal Server Error", "aa000012", "192.0.2.12"),
]
