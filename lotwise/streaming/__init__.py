"""Shipment reports arriving as streams of files."""
