"""Publishing, matching, alerting and analysis jobs for flight bookings and payment attempts."""

from datetime import timedelta

# How long a booking is held. Only payments within this window are matched to it.
PAYMENT_WINDOW = timedelta(hours=1)
LATENESS = timedelta(hours=1)

SETTLED = "Settled"
DECLINED = "Declined"
PAYMENT_STATUSES = (SETTLED, DECLINED, "Opened", "In review")
