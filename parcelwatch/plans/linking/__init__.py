"""Link related orders by shipment, buyer and address."""
