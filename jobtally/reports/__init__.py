"""Business reports over hourly facts and raw events.

Reports aggregate before joining or applying window functions, so a window partition holds at most
one row per hour, day or month for a key, regardless of that key's traffic volume.
"""
