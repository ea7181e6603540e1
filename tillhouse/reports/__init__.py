"""Reports on orders, stores, customers and promotions, built on silver and gold."""
