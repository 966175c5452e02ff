SELECT * FROM {{eight_card_features card_train}}
