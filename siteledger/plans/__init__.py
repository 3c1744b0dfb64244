"""End-to-end reports and the scheduled jobs that publish them."""
