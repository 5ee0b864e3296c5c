"""Models for scoring, segmentation, recommendation and forecasting.

Every model trains only on orders dated before its cutoff. If later orders exist, the actual outcome is
added to each row afterwards, so a run with a past cutoff also serves as a backtest.
"""
