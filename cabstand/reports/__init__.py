"""Revenue and payment reports. Each pre-aggregates trips so that window functions and rankings run on few rows."""
