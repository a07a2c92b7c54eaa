"""Streaming jobs that incrementally update tables as raw trip files arrive.

None of them uses a watermark: trips arrive months late and faulty clocks report pickups decades ahead, so any watermark
would drop valid rows. Unbounded state is kept in the output tables rather than in the state store.
"""
