replace(replace(replace(replace(replace(replace(replace(lower(@),
    'misc_pos', 'retail'), 'misc_net', 'retail'), 'shopping_pos', 'retail'),
    'shopping_net', 'retail'), 'gas_transport', 'travel'),
    'grocery_pos', 'food'), 'grocery_net', 'food')
