"""Multi-step plans that write the layered lake."""
