"""Storage for intermediate tables, and helpers that publish results while keeping older versions."""
