"""Structured Streaming jobs that keep warehouse tables up to date.

Orders can arrive weeks late and voucher events months late, and financial data must not be dropped.
The jobs therefore use no watermarks, and their results do not depend on arrival order, batch
boundaries or restarts.
"""
