"""Readers that bind inputs by column name and enforce their schema contracts."""
