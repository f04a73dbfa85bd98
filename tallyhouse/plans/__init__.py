"""Batch jobs that write to a warehouse. Each can be interrupted at any point and safely rerun."""
