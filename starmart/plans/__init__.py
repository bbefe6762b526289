"""Batch jobs that write data: warehouse loading and verification, order settlement and table maintenance."""
